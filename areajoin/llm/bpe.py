"""Byte-pair encoding and decoding of whole texts, producing the same token ids as the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from areajoin.llm.batches import release_memory, slices_by_cost, text_slices
from areajoin.llm.frames import pack_input_columns, unpack_input_columns, text_or_empty
from areajoin.llm.vocabulary import Vocabulary, check_supported
from areajoin.plans.expressions import column
from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

_SLICE_BYTES, _SLICE_TOKENS = 2**19, 2**18


def tokenizer_file(name: str) -> Path:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


class BytePairCodec:
    """BPE encoder and decoder backed by a JSON vocabulary file, which is read once and broadcast.

    Special tokens are neither added nor skipped; any that appear in the text are encoded to their ids. There is no
    truncation or padding. Null or empty text encodes to an empty array, and a null or empty array decodes to an
    empty string. Rows are processed independently, so duplicates are preserved and no shuffle is needed. Output
    columns replace input columns of the same name.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        check_supported(json.loads(tokenizer_json))
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(
        self, df: DataFrame, text: str = "text", out: str = "token_ids"
    ) -> DataFrame:
        """Encode the ``text`` column to token ids in column ``out``."""
        return df.withColumn(
            out, self._over_texts(Vocabulary.encode, text, "array<int>")
        )

    def decode(
        self, df: DataFrame, ids: str = "token_ids", out: str = "text"
    ) -> DataFrame:
        """Decode the ``ids`` column to text in column ``out``, skipping null and unknown ids."""
        vocab_broadcast = self._shared

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for batch_slice in slices_by_cost(
                    batch.value_lengths().fill_null(0).to_numpy() + 1, _SLICE_TOKENS
                ):
                    yield _get_cached_vocabulary(vocab_broadcast).decode(
                        batch[batch_slice]
                    )
                release_memory()

        return df.withColumn(out, decode(column(ids)))

    def round_trip(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``token_ids`` and their ``decoded`` text in a single Python UDF pass."""
        result_col = self._over_texts(
            _encode_and_decode, text, "struct<token_ids: array<int>, decoded: string>"
        )
        return unpack_input_columns(
            pack_input_columns(df, both=result_col).select("row", "both.*"),
            "token_ids",
            "decoded",
        )

    def _over_texts(
        self,
        func: Callable[[Vocabulary, pa.Array], pa.Array],
        text: str,
        return_type: str,
    ) -> Column:
        vocab_broadcast = self._shared

        @arrow_udf(return_type)
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for batch_slice in text_slices(batch, _SLICE_BYTES):
                    yield func(
                        _get_cached_vocabulary(vocab_broadcast), batch[batch_slice]
                    )
                release_memory()

        return encode(make_valid_utf8(text_or_empty(text)))


def _encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> pa.StructArray:
    ids = vocabulary.encode(texts)
    return pa.StructArray.from_arrays(
        [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
    )


def _get_cached_vocabulary(vocab_broadcast: Broadcast) -> Vocabulary:
    """Build the vocabulary once per worker, caching it in the broadcast value, which persists across tasks."""
    if "tables" not in vocab_broadcast.value:
        vocab_broadcast.value["tables"] = Vocabulary(
            vocab_broadcast.value["definition"]
        )
    return vocab_broadcast.value["tables"]
