"""Remove duplicates, cancellations and price outliers from the deal ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
)

from areajoin.dataset import NO_PLATE, Dataset, Source, is_located, source_projects
from areajoin.operators.groups import middle_values
from areajoin.plans.joins import size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.sources.tables import TableStore
from areajoin.sources.warehouse import Warehouse

CLEAN_TABLE = "deal_clean"
QUARANTINE_TABLE = "deal_quarantine"
# A price that differs from its plate's median by more than this factor was most likely entered in the wrong unit.
_OUTLIER_FACTOR = 10


def clean_deals(data: Dataset, target: TableStore) -> tuple[DataFrame, DataFrame]:
    """Split the deals into a clean table and a quarantine table with the rejection reason in ``outcome``.

    Both tables keep the original values and add ``first_id`` (the lowest id among rows that differ only in id), the
    plate containing the project, and that plate's lower median price per square metre.
    """
    deals = _validate_deals(data)
    columns = data.table("deal_info").columns
    is_valid = col("fault").isNull()
    sale = struct("amount", "floor_area")
    valid_deals = deals.filter(is_valid & is_located("located_plate_id"))
    medians = middle_values(
        valid_deals,
        ["located_plate_id"],
        struct(*_price_sort_keys(), sale.alias("sale")),
        _unit_price(sale),
    )
    medians = medians.select("located_plate_id", col("lower.sale").alias("level"))

    median_sale = when(is_valid, col("level"))
    scaled_price = col("amount") * median_sale.floor_area
    scaled_median = median_sale.amount * col("floor_area")
    outlier_reason = when(
        (scaled_price > scaled_median * _OUTLIER_FACTOR)
        | (scaled_price * _OUTLIER_FACTOR < scaled_median),
        "price_outlier",
    )
    classified = size_aware_join(deals, medians, ["located_plate_id"], "left").select(
        *columns,
        "first_id",
        "located_plate_id",
        _unit_price(median_sale).alias("plate_price"),
        coalesce("fault", outlier_reason).alias("outcome"),
    )
    clean = target.overwrite(
        CLEAN_TABLE, classified.filter("outcome IS NULL").drop("outcome")
    )
    return clean, target.overwrite(
        QUARANTINE_TABLE, classified.filter("outcome IS NOT NULL")
    )


def deal_ledger_cleaning(spark: SparkSession, source: Source) -> DataFrame:
    """Clean the ledger and return every deal with its outcome, read back from the two published tables."""
    clean, quarantined = clean_deals(Dataset(spark, source), Warehouse.create(spark))
    all_deals = clean.withColumn("outcome", lit("accepted")).unionByName(quarantined)
    return all_deals.select(
        "id", "first_id", "located_plate_id", "outcome", "plate_price"
    )


def _validate_deals(data: Dataset) -> DataFrame:
    """Return the deals with ``first_id``, ``located_plate_id`` and any ``fault`` that excludes them from pricing."""
    deals = data.table("deal_info")
    deals = deals.withColumn("content", struct(*deals.drop("id").columns))
    content_counts = deals.groupBy("content").agg(
        F.min("id").alias("first_id"), count("*").alias("entries")
    )
    deals = size_aware_join(
        deals, content_counts.filter("entries > 1").drop("entries"), ["content"], "left"
    ).drop("content")
    plates = data.with_plate(source_projects(data.projects(), "x", "y"))
    plates = plates.selectExpr("source_project_id", "plate_id AS located_plate_id")
    deals = size_aware_join(deals, plates, ["source_project_id"], "left").fillna(
        {"located_plate_id": NO_PLATE}
    )

    is_complete = (
        col("deal_date").isNotNull() & (col("amount") > 0) & (col("floor_area") > 0)
    )
    rejection_reason = (
        when(col("id") != col("first_id"), "duplicate")
        .when(col("amount") < 0, "cancelled")
        .when(~is_complete.eqNullSafe(True), "incomplete")
    )
    return materialize(
        deals.withColumns(
            {"first_id": coalesce("first_id", "id"), "fault": rejection_reason}
        )
    )


def _unit_price(sale: Column) -> Column:
    """Compute the price per square metre.

    Scaling by 100 makes both operands integers, so the double is rounded only once and preserves the price order.
    """
    return try_divide(
        (sale["amount"] * 100).cast("double"), (sale["floor_area"] * 100).cast("double")
    )


def _price_sort_keys() -> list[Column]:
    """Build unit price sort keys by long division: the integer part and two groups of 12 decimal digits.

    This precision is enough to distinguish any two different prices.
    """
    dividend, area = (
        (col(name) * 100).cast("decimal(26,0)") for name in ("amount", "floor_area")
    )
    sort_keys = []
    for _ in range(3):
        sort_keys.append(call_function("div", dividend, area))
        dividend = (dividend % area).cast("decimal(12,0)") * lit(10**12).cast(
            "decimal(13,0)"
        )
    return sort_keys
