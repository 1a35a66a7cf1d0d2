"""Queries that run each corpus operator with production settings on the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    length,
    sha2,
    size,
    sort_array,
)

from areajoin.llm.bpe import BytePairCodec, tokenizer_file
from areajoin.llm.chat import format_chats
from areajoin.llm.jaccard import JaccardJoin
from areajoin.llm.licenses import scan_licenses
from areajoin.llm.main_text import extract_main_text
from areajoin.llm.mixing import MixTarget, mix_sources
from areajoin.llm.neighbours import nearest_by_cosine
from areajoin.llm.quality import is_held_out, score_quality, train_quality_model
from areajoin.llm.rule_ensemble import RuleEnsemble
from areajoin.llm.sharding import ShardTable, assign_shards
from areajoin.llm.top_k import top_k_inner_products
from areajoin.plans.partitions import ensure_parallelism
from areajoin.sources.tables import ParquetFolder

NUM_SHARDS = 256
MIX_TARGET = MixTarget(entropy=0.98, max_epochs=4.0, budget=0.8)
VOCABULARY_FILE = "word_bpe_49k.json"


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot and a shard."""
    return assign_shards(
        _table(spark, folder, "documents"), ShardTable.fill(NUM_SHARDS)
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 80% of the corpus's token count so that no source dominates, with one row per sampled document."""
    return mix_sources(_table(spark, folder, "documents"), MIX_TARGET).documents


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations that are not a prefix of another as ChatML, with the assistant spans."""
    return format_chats(_table(spark, folder, "conversations"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th vector, return the top 20 other vectors by inner product, with a quantisation step of 1/64."""
    vectors = _table(spark, folder, "embeddings")
    return top_k_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20, scale=64
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages = extract_main_text(ensure_parallelism(_table(spark, folder, "pages")))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a connected component, linking at Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(n=4, threshold=0.85).components(
        _table(spark, folder, "documents")
    )


def cosine_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector, return the 5 nearest other vectors by cosine similarity."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_by_cosine(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pinned-phrase start positions and labels, labels from all rules, and confidence score."""
    scanned = scan_licenses(_read_texts(spark, folder))
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection.pinned)
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").cast("bigint").alias("first_word"),
        array_max("base.first_word").cast("bigint").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return (
        production_codec(spark)
        .round_trip(_read_texts(spark, folder))
        .select("doc_id", *token_checksums())
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out from training."""
    scored = score_quality(_read_texts(spark, folder), quality_model(spark, folder))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Train the quality classifier on the folder's labels, excluding the 20% holdout set."""
    return train_quality_model(
        _table(spark, folder, "documents"),
        _table(spark, folder, "labels").filter(~is_held_out()),
    )


def production_codec(spark: SparkSession) -> BytePairCodec:
    return BytePairCodec(spark, tokenizer_file(VOCABULARY_FILE))


def token_checksums() -> list[Column]:
    """Return round-trip check columns: the token count and SHA-256 hashes of the decimal ids and the decoded text."""
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return ParquetFolder(spark, folder).read(name)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(
        _table(spark, folder, "documents").select("doc_id", "text")
    )
