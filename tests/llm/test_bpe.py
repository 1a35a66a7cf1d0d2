import json
import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from areajoin.llm.backtracking import BacktrackingEncoder
from areajoin.llm.bpe import BytePairCodec, tokenizer_file
from areajoin.llm.vocabulary import Vocabulary, check_supported
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import table

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def apply_merges_sequentially(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(6))
def test_backtracking_matches_reference_bpe_on_all_short_words(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = BacktrackingEncoder("ab", merges)
    for word in (
        "".join(letters)
        for length in range(10)
        for letters in product("ab", repeat=length)
    ):
        assert [
            tokens[token_id] for token_id in encoder.encode(word)
        ] == apply_merges_sequentially(word, merges)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_encode_and_decode_match_tokenizers_library(name):
    # Generate random strings from characters that tokenizers tend to handle inconsistently.
    rng = random.Random(12)
    edge_cases = [
        *"ab  \n\t'sSΣİß\u0301é😀1.!\x00\x1c\x85\xa0\u180e\u200b\u3000한",
        "'ll",
        "</w>",
        "<|endoftext|>",
    ]
    latin = [*map(chr, range(256)), *"   ''sa" * 9]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(30)))
        for alphabet in (edge_cases, latin)
        for _ in range(500)
    ]
    texts += ["a" * 20_001, "ab" * 5000, "<|ENDOFTEXT|><|startoftext|>"]
    vocabulary = Vocabulary(tokenizer_file(name).read_text())
    reference = Tokenizer.from_file(str(tokenizer_file(name)))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == [
        reference.decode(seq, skip_special_tokens=False) for seq in expected
    ]


def test_byte_level_round_trip_is_lossless(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, " Grüße, 世界!\r\n"),
        (2, " Grüße, 世界!\r\n"),
        (3, "long text " * 120_000),
    ]
    codec = BytePairCodec(spark, tokenizer_file(BYTE_LEVEL))
    docs = table(spark, rows).withColumn("both", lit(0))
    expected = [(*row, 0, row[1] or "") for row in rows]
    assert_same_rows(
        collect_rows(codec.decode(codec.encode(docs), out="decoded").drop("token_ids")),
        expected,
    )
    assert_same_rows(
        collect_rows(
            codec.round_trip(docs.withColumn("token_ids", lit(1))).drop("token_ids")
        ),
        expected,
    )
    assert codec.round_trip(docs.limit(0)).isEmpty()

    edge_case_ids = table(
        spark, [(None,), ([],), ([-1, 64, None, 10**9, 65],)], "token_ids array<int>"
    )
    assert sorted(text for _, text in collect_rows(codec.decode(edge_case_ids))) == [
        "",
        "",
        "ab",
    ]


def test_rejects_unsupported_normalizer():
    config = json.loads(tokenizer_file(WORD_LEVEL).read_text())
    with pytest.raises(ValueError, match="normalizer"):
        check_supported(config | {"normalizer": {"type": "NFKC"}})
