"""Equi-joins that broadcast based on measured size and otherwise salt hot keys."""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from areajoin.plans import settings
from areajoin.plans.expressions import column, quote_identifier
from areajoin.plans.lineage import materialize, materialize_if_derived
from areajoin.plans.partitions import default_parallelism

# Number of hash buckets used to track hot keys, which bounds the lookup table's size. A non-skewed key that
# collides with a hot key is split along with it.
_HOT_SLOTS = 2**20
# Expected number of sampled rows for the smallest key worth splitting, used when estimating per-key row counts.
_SAMPLE_PER_KEY = 200


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its row count, in-memory size in bytes and any additional statistics."""

    rows: DataFrame
    count: int
    size: int
    stats: Row

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= settings.broadcast_bytes(self.rows.sparkSession)


def measure(rows: DataFrame, **stats: Column) -> Measured:
    """Checkpoint ``rows``, collecting the row count, size and ``stats`` aggregates in the same pass."""
    metric_exprs = {"_rows": F.count("*"), "_bytes": F.sum(row_bytes(rows)), **stats}
    observation = Observation()
    checkpointed = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metrics = observation.get
    return Measured(
        checkpointed, metrics.pop("_rows"), metrics.pop("_bytes") or 0, Row(**metrics)
    )


def row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return F.expr(
        " + ".join(
            [
                "16L",
                *(
                    _bytes_sql(quote_identifier(field.name), field.dataType)
                    for field in rows.schema
                ),
            ]
        )
    )


def _bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for a value's size in Spark's row format: 8 bytes for its slot, plus its header and content."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _bytes_sql(f"{expr}.{quote_identifier(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_size_sql = _bytes_sql("item", data_type.elementType)
        if "item" not in item_size_sql:
            return f"24 + coalesce(array_size({expr}), 0) * ({item_size_sql})"
        return f"24 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size_sql}), 0)"
    return "8L"


class HotKeys:
    """Keys with too many rows for one task, detected from a ``sample`` containing only the key columns.

    The threshold is the smaller of the rows per core and ``rowsPerTask``, with a floor of one tenth of
    ``rowsPerTask``. The estimates affect only partitioning, never which rows are used. An instance is truthy if
    any hot key was detected.
    """

    def __init__(self, sample: DataFrame):
        spark = sample.sparkSession
        self._types = {field.name: field.dataType for field in sample.schema}
        max_rows = settings.rows_per_task(spark)
        key_counts = sample.groupBy(*map(column, self._types)).agg(
            (F.count("*") / _sample_fraction(spark)).alias("_size")
        )
        key_counts = measure(key_counts, total=F.sum("_size"), largest=F.max("_size"))
        threshold = min(
            max_rows,
            max(
                max_rows / 10,
                (key_counts.stats.total or 0) / default_parallelism(spark),
            ),
        )
        self._any = (key_counts.stats.largest or 0) > threshold
        slots = key_counts.rows.filter(col("_size") > threshold).groupBy(
            self._slot(key_counts.rows).alias("_hot_slot")
        )
        self._slots = broadcast(
            slots.agg(ceil(F.max("_size") / threshold).alias("_parts"))
        )

    @classmethod
    def among(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        return cls(_sample_rows(rows.select(*map(column, keys))))

    def __bool__(self) -> bool:
        return self._any

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``_parts``: the number of partitions the row's key needs, or null if the key is not hot."""
        if not self:
            return rows.withColumn("_parts", lit(None).cast("bigint"))
        return (
            rows.withColumn("_hot_slot", self._slot(rows))
            .join(self._slots, "_hot_slot", "left")
            .drop("_hot_slot")
        )

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a salted shuffle join that distributes each hot key's left rows across several tasks.

        Right rows are replicated only for hot keys. The salt depends on a row's values and input partition but
        not on row order, so duplicate rows are also split and task retries assign the same salts.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A {how} join cannot be salted")
        hashable_cols = (
            column(name)
            for name, data_type in left.dtypes
            if not re.search(r"\b(map<|variant\b)", data_type)
        )
        row_hash = xxhash64(*hashable_cols, spark_partition_id())
        num_salts = coalesce("_parts", lit(1))
        left_salt = right_salt = lit(0).cast("bigint")
        if self:
            left, right = self.mark(left), self.mark(right)
            left_salt = pmod(row_hash, num_salts)
            right_salt = explode(sequence(lit(0), num_salts - 1))
        has_null_key = reduce(
            operator.or_, (column(key).isNull() for key in self._types)
        )
        left = left.withColumn(
            "_salt", when(has_null_key, row_hash).otherwise(left_salt)
        ).drop("_parts")
        right = right.withColumn("_salt", right_salt).drop("_parts")
        return left.join(right.hint("merge"), [*self._types, "_salt"], how).drop(
            "_salt"
        )

    def _slot(self, rows: DataFrame) -> Column:
        """Return the key's hash bucket.

        Keys are cast to the sample's types first, because equal values of different types hash differently.
        """
        keys = (
            (
                column(key)
                if rows.schema[key].dataType == data_type
                else column(key).try_cast(data_type)
            )
            for key, data_type in self._types.items()
        )
        return pmod(xxhash64(*keys), lit(_HOT_SLOTS))


class Sample:
    """A lazily materialized sample that lets several joins detect their hot keys with a single scan."""

    def __init__(self, rows: DataFrame):
        self._population = rows

    @cached_property
    def _rows(self) -> DataFrame:
        return materialize(_sample_rows(self._population))

    def hot_keys(self, *keys: Column | str) -> HotKeys:
        return HotKeys(self._rows.select(*keys))

    def sizes(self, *keys: str) -> DataFrame:
        """Return each sampled key with its estimated row count in ``_size``."""
        fraction = _sample_fraction(self._rows.sparkSession)
        return self._rows.groupBy(*map(column, keys)).agg(
            (F.count("*") / fraction).alias("_size")
        )


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLE_PER_KEY / (settings.rows_per_task(spark) / 10))


def _sample_rows(rows: DataFrame) -> DataFrame:
    return rows.sample(_sample_fraction(rows.sparkSession), seed=0)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: Sample | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting the left side's hot keys. Omitting ``sample`` costs an extra scan of ``left``."""
    if sample is not None:
        return sample.hot_keys(*map(column, keys)).join(left, right, how)
    left = materialize_if_derived(left)
    return HotKeys.among(left, keys).join(left, right, how)


def size_aware_join(
    left: DataFrame,
    right: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    sample: Sample | None = None,
) -> DataFrame:
    """Use a broadcast join if the measured size of ``right`` allows it, otherwise a salted shuffle join."""
    measured = right if isinstance(right, Measured) else measure(right)
    if measured.fits_broadcast:
        return left.join(broadcast(measured.rows), list(keys), how)
    return salted_join(left, measured.rows, keys, how, sample)
