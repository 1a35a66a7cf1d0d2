"""From raw documents to training tokens: filter by quality, drop near duplicates, mix the sources, and encode.

Each stage's output is written as Parquet to a shared folder and read back by the next stage, so losing an
executor requires recomputing at most part of one stage.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from areajoin.llm.frames import pack_input_columns, unpack_input_columns
from areajoin.llm.jaccard import JaccardJoin
from areajoin.llm.mixing import mix_sources
from areajoin.llm.quality import keep_quality
from areajoin.llm.queries import (
    MIX_TARGET,
    production_codec,
    quality_model,
    token_checksums,
)
from areajoin.plans.expressions import column
from areajoin.plans.lineage import new_folder
from areajoin.plans.partitions import ensure_parallelism
from areajoin.session import session_builder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the labelled documents in ``sf_dir``.

    Each row is scored independently on its full text, with null treated as empty. All columns are preserved.
    """
    return keep_quality(ensure_parallelism(docs), quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of documents linked by Jaccard similarity >= 0.8 on 5-word shingles.

    Rows that share an ID are deduplicated to one. Rows with no words or a null ID match nothing and are kept.
    """
    return JaccardJoin(n=5, threshold=0.8).drop_duplicates(docs)


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its share of the token budget, emitting one row each time a document is sampled.

    A null source is treated as a separate source, and sources with no words are not sampled.
    """
    rows = pack_input_columns(
        docs, **{name: column(name) for name in ("doc_id", "source", "text")}
    )
    return unpack_input_columns(mix_sources(rows, MIX_TARGET).documents)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its ``token_ids``, token count, and checksums of the IDs and the decoded text.

    Null or empty text produces no tokens. Other columns are preserved unless their names collide with output columns.
    """
    rows = pack_input_columns(ensure_parallelism(docs), text=column("text"))
    encoded = (
        production_codec(spark)
        .round_trip(rows)
        .select("row", "token_ids", *token_checksums())
    )
    return unpack_input_columns(encoded, *encoded.columns[1:]).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_target),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's stored output.

    Stage outputs are written to the new folder ``output_dir``, which defaults to one under ``spark.checkpoint.dir``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = output_dir or new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder that gets one table per stage")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.input, args.output)


if __name__ == "__main__":
    main()
