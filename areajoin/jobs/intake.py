"""Ingest daily deliveries of sightings from JSON Lines files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from areajoin.dataset import Dataset
from areajoin.jobs.visitors import locate_sightings
from areajoin.operators.groups import repeat_rows, union_tables, sum_per_key
from areajoin.plans.lineage import materialize
from areajoin.sources import files
from areajoin.sources.json_lines import read_json_lines
from areajoin.sources.schemas import declared_schema
from areajoin.sources.snapshots import SnapshotTable

_PARTITION_PREFIX = "load_date="


def load_deliveries(data: Dataset, input_path: str, output_path: str) -> DataFrame:
    """Load the ``load_date=...`` partitions of ``input_path``, and count lines and devices per load, status and plate.

    ``output_path`` holds three snapshot tables partitioned by ``load_date``: ``located`` (the sightings), ``broken``
    (malformed lines with their text and file) and ``counts``. Only partitions with new or changed files are read,
    and each is overwritten in all three tables. Partitions removed from the input are retained in the output.
    """
    spark = data.spark
    located_table, malformed_table, counts_table = (
        SnapshotTable(spark, f"{output_path}/{name}", "load_date")
        for name in ("located", "broken", "counts")
    )
    loaded_fingerprints = counts_table.progress.get("deliveries", {})
    input_fingerprints = _fingerprint_partitions(spark, input_path)
    changed_days = {
        day
        for day, fingerprint in input_fingerprints.items()
        if loaded_fingerprints.get(day) != fingerprint
    }
    if changed_days or not counts_table.exists:
        schema = declared_schema("visitor_map", without=["load_date"])
        lines = read_json_lines(spark, input_path, schema, "load_date date")
        lines = lines.filter(
            col("load_date").isin([date.fromisoformat(day) for day in changed_days])
        )
        origin = when(col("record").isNull(), struct("line", "file")).alias("origin")
        lines = lines.select("record.*", "load_date", origin)
        # If the plates are too large to broadcast, the join would parse the lines twice and lose the date partitioning.
        in_place = data.plate_index.assigns_in_place(lines)
        lines = materialize(
            locate_sightings(data, lines if in_place else materialize(lines))
        )

        # The input is already partitioned by date, so the partitioned write needs no shuffle.
        located_table.overwrite(
            lines.filter("origin IS NULL").drop("origin"),
            changed_days,
            arranged=in_place,
        )
        valid_counts, malformed_counts = _aggregate_lines(lines)
        malformed_table.overwrite(
            repeat_rows(
                malformed_counts.select("origin.*", "load_date", "row_count"),
                "row_count",
            ),
            changed_days,
        )
        # Only this final write marks the partitions as loaded, so they are reprocessed after an interrupted run.
        counts_table.overwrite(
            _build_load_summary(valid_counts, malformed_counts),
            changed_days,
            deliveries=loaded_fingerprints | input_fingerprints,
        )
    return counts_table.read()


def _fingerprint_partitions(spark: SparkSession, input_path: str) -> dict[str, int]:
    """Hash the file paths, sizes and modification times of each date partition without opening any file."""
    days = (
        name.removeprefix(_PARTITION_PREFIX)
        for name in files.list_folder(spark, input_path)
        if name.startswith(_PARTITION_PREFIX)
    )
    listing = spark.read.format("binaryFile").load(input_path)
    by_day = listing.groupBy(
        regexp_extract("path", f".*/{_PARTITION_PREFIX}([^/]+)/", 1)
    )
    hashes = dict(
        by_day.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).collect()
    )
    return {day: hashes.get(day, 0) for day in days}


def _aggregate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``row_count`` and ``devices`` per day and plate, and per day and malformed line, in a single pass."""
    aggregations = count("*").alias("row_count"), count_distinct("user_mac").alias(
        "devices"
    )
    counts = materialize(
        lines.groupBy("load_date", "plate_id", "origin").agg(*aggregations)
    )
    return counts.filter("origin IS NULL").drop("origin"), counts.filter(
        "origin IS NOT NULL"
    )


def _build_load_summary(
    valid_counts: DataFrame, malformed_counts: DataFrame
) -> DataFrame:
    counts_by_status = {
        "loaded": valid_counts,
        "broken": sum_per_key(
            ["load_date", "plate_id"], malformed_counts.drop("origin")
        ),
    }
    return union_tables(counts_by_status, "status").select(
        "load_date", "status", "plate_id", "row_count", "devices"
    )
