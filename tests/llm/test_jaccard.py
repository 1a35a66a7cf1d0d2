import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from areajoin.llm.jaccard import JaccardJoin
from areajoin.llm.overlaps import link_tile
from areajoin.llm.shingles import shingle_sets
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import jaccard_components, shingles, table, words

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    " ",
    "One",
    "ONE\x0b",
    "one two",
    "É a",
    "é a",
    "a\xa0b\x1cc",
    "a " * 6,
    "a " * 5,
]


def build_edge_case_corpus() -> dict[int, str | None]:
    """Build a corpus with near and exact duplicates, sliding windows, a shared passage and near-threshold lengths."""
    rng = random.Random(9)
    base, chain, passage, long_doc = (
        words(rng, count) for count in (120, 260, 60, 20_000)
    )
    texts = [
        [word if rng.random() > 0.012 else "edit" for word in base] for _ in range(70)
    ] + [base] * 20
    texts += [chain[start : start + 100] for start in range(0, 160, 6)]
    texts += [passage + words(rng, rng.randint(1, 30)) for _ in range(40)]
    texts += [[f"w{i}" for i in range(count)] for count in (19, 20, 23, 24, 30)]
    texts += [long_doc, long_doc[900:], *(words(rng, 40) for _ in range(20))]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("session", "n", "threshold", "limits"),
    [
        ("cramped", 4, "0.85", {"block_rows": 9, "entries_per_task": 3000}),
        ("spark", 1, "0.5", {"block_rows": 40, "entries_per_task": 400}),
    ],
)
def test_components_and_link_counts_match_brute_force(
    request, session, n, threshold, limits
):
    docs = build_edge_case_corpus()
    docs_df = table(request.getfixturevalue(session), list(docs.items()))
    components_df = JaccardJoin(n, float(threshold), **limits).components(
        docs_df, count_links=True
    )
    assert_same_rows(
        collect_rows(components_df), jaccard_components(docs, n, threshold)
    )


def test_connects_near_duplicate_cluster_without_multiplying_all_tiles(
    spark, monkeypatch
):
    base = " ".join(words(random.Random(15), 150))
    docs = build_edge_case_corpus() | {1000 + i: f"{base} copy{i}" for i in range(300)}
    partner_counts = []
    original_multiply = JaccardJoin._multiply

    def multiply_spy(self, members, texts):
        partner_counts.append(
            members.filter("doc_id >= 1000").select(explode("partners")).count()
        )
        return original_multiply(self, members, texts)

    monkeypatch.setattr(JaccardJoin, "_multiply", multiply_spy)
    components_df = JaccardJoin(block_rows=10).components(
        table(spark, list(docs.items()))
    )
    assert_same_rows(
        collect_rows(components_df),
        [row[:3] for row in jaccard_components(docs, 5, "0.8")],
    )
    assert sum(partner_counts) == 2 * 300


def test_hashing_shingles_preserves_intersection_sizes():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "b a c d",
        "a b c d",
        " A  B c d e ",
    ]
    hashed_sets = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(["skipped", *texts])[1:], 3)
    ]
    raw_sets = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


def test_large_tile_sums_overlaps_from_dense_and_sparse_columns():
    rng = np.random.default_rng(10)
    sets = [
        [*range(4), *(4 + rng.choice(900, 8, replace=False)).tolist()]
        for _ in range(300)
    ]
    constant_columns = dict.fromkeys(("left", "right", "block", "copies"), [1] * 300)
    actual = link_tile(
        pa.table({"doc_id": range(300), "shingles": sets, **constant_columns}),
        Fraction(1, 3),
    )
    expected = jaccard_components(
        {doc_id: " ".join(map(str, hashes)) for doc_id, hashes in enumerate(sets)},
        1,
        "1/3",
    )
    assert (
        collect_rows(actual)
        == [(doc_id, root, n_links) for doc_id, _, root, n_links in expected if n_links]
        != []
    )


def test_drop_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(words(random.Random(11), 200))
    expected = [(1, text), (4, "zebra"), (5, None), (6, ""), (None, text), (None, text)]
    docs_df = table(
        spark,
        [*expected, (1, text), (2, text + " more"), (3, text.upper()), (4, "aardvark")],
    )
    conflicting_df = docs_df.withColumns(
        {name: lit("mine") for name in ("component_id", "row", "size")}
    )
    assert_same_rows(
        collect_rows(JaccardJoin().drop_duplicates(conflicting_df)),
        [(*row, *["mine"] * 3) for row in expected],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no documents", "no words"]
)
def test_components_handles_empty_input_and_empty_texts(spark, rows):
    assert sorted(collect_rows(JaccardJoin().components(table(spark, rows)))) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]
