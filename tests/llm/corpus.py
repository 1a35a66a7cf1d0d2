"""Synthetic text generators and pure-Python reference implementations of the corpus operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import brute
from tests.comparing import data_folder

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()
_STOP_WORDS = "the of and a to in is it".split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(2)


def read_fixture_rows(name: str, scale_factor: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_folder(scale_factor)}/{name}.parquet").to_pylist()


def words(rng: random.Random, count: int) -> list[str]:
    def random_word() -> str:
        return (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return [random_word() for _ in range(count)]


def random_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def random_junk_text(rng: random.Random, count: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, a pipe-separated menu, or a single repeated word."""
    tokens = words(rng, count)
    return rng.choice(
        [
            "!! ".join(tokens).upper(),
            "### ".join(tokens),
            " | ".join(tokens),
            " ".join(tokens[:1] * count),
        ]
    )


def shingles(text: str | None, n: int) -> set[tuple[bytes, ...]]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(tokens[start : start + n])
            for start in range(max(len(tokens) - n + 1, 1))
        }
        if tokens
        else set()
    )


def jaccard_components(
    docs: dict[int, str | None], n: int, threshold: str
) -> list[tuple]:
    """Return each document's ID, shingle count, connected component and degree, by comparing all pairs."""
    sets = {doc_id: shingles(text, n) for doc_id, text in docs.items()}
    min_sim = Fraction(threshold)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, size in overlaps
        if size and size >= min_sim * (len(sets[a]) + len(sets[b]) - size)
    ]
    component_ids = brute.components(edges)
    return [
        (
            key,
            len(sets[key]),
            component_ids.get(key, key),
            sum(key in edge for edge in edges),
        )
        for key in sets
    ]
