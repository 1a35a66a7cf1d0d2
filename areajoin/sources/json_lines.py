"""Read JSON Lines input files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, json_array_length, lit, when
from pyspark.sql.types import StructType

from areajoin.plans.expressions import compute_once

_CORRUPT_RECORD_COLUMN = "_corrupt_line"


def read_json_lines(
    spark: SparkSession, folder: str, schema: str, *partition_columns: str
) -> DataFrame:
    """Return one row per line, with the raw ``line``, its source ``file`` and the parsed ``record`` (null if malformed).

    A valid line is a single JSON object that matches ``schema`` and has no trailing content. Partially parsed
    values are discarded. ``partition_columns`` are DDL definitions of the columns read from ``name=value`` folders.
    """
    lines = spark.read.text(folder).selectExpr(
        "*", "value AS line", "_metadata.file_path AS file"
    )
    lines = lines.to(
        StructType.fromDDL(
            ", ".join(["line string", "file string", *partition_columns])
        )
    )
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parsed = compute_once(
        lines,
        record=from_json("line", f"{schema}, {_CORRUPT_RECORD_COLUMN} string", options),
    )
    record = col("record")
    is_valid = record[_CORRUPT_RECORD_COLUMN].isNull() & _is_single_json_value(
        col("line")
    )
    return compute_once(
        parsed, record=when(is_valid, record.dropFields(_CORRUPT_RECORD_COLUMN))
    )


def _is_single_json_value(line: Column) -> Column:
    """Check for exactly one JSON value. Wrap the line in an array, as Spark otherwise ignores trailing content."""
    length, padded_length = (
        json_array_length(concat(lit("["), line, lit(suffix)))
        for suffix in ("]", ",0]")
    )
    # Only a closing bracket in the line can end the array early, so other lines skip the second parse.
    return (length == 1) & (~line.contains("]") | (padded_length == 2))
