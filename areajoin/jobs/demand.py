"""Compare weekly sales site visitors with homes sold for each plate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    transform,
    try_divide,
)

from areajoin.dataset import Dataset, Source, is_located
from areajoin.functions.clock import week_start
from areajoin.jobs.projects import backfilled_projects, is_incomplete, ledger_areas
from areajoin.operators.groups import sum_per_key, drop_nulls
from areajoin.reports.market import valid_sales
from areajoin.sources.tables import TableStore
from areajoin.sources.warehouse import Warehouse

DEMAND_TABLE = "plate_demand_weekly"
# A visitor counts as a recent prospect in the week of the visit and the following three weeks.
_RECENT_WEEKS = 4
_PLATE_WEEK_KEYS = ["plate_id", "week_start"]


def publish_weekly_demand(data: Dataset, target: TableStore) -> DataFrame:
    """Overwrite ``plate_demand_weekly`` with one row per plate and week that has a visit or a sale.

    A prospect is a device seen inside a fence of the site that recorded it. It is new in the first week it visits the
    plate, and local if its home is in that plate. Deals are attributed to their plate after the backfill.
    """
    deals = (
        ledger_areas(backfilled_projects(data))
        .apply(valid_sales(data), is_incomplete())
        .filter(is_located())
    )
    deals = deals.select(
        "plate_id",
        week_start(col("deal_date")).alias("week_start"),
        lit(1).alias("deals"),
    )
    weekly_totals = sum_per_key(
        _PLATE_WEEK_KEYS, _get_weekly_prospects(data), deals
    ).filter("prospects > 0 OR deals > 0")
    demand = weekly_totals.withColumn(
        "deals_per_prospect", try_divide("deals", "recent_prospects")
    )
    return target.overwrite(DEMAND_TABLE, demand)


def plate_demand_weekly(spark: SparkSession, source: Source) -> DataFrame:
    """Publish each plate's weekly sales site visitors and sales as a managed table, and return it."""
    return publish_weekly_demand(Dataset(spark, source), Warehouse.create(spark))


def _get_weekly_prospects(data: Dataset) -> DataFrame:
    """Return one row per plate, device and week in which the device is recent, with a flag per prospect type."""
    sightings = data.sightings("user_mac", "create_time", "case_id", "x")
    visits = data.with_plate(
        drop_nulls(data.own_fence_index.assign(sightings, "fence_id"), "fence_id")
    )
    # The result per device is bounded by the number of weeks and plates, regardless of its sighting count.
    visitors = visits.filter(is_located()).groupBy(
        "plate_id", col("user_mac").alias("mac")
    )
    visitors = visitors.agg(collect_set(week_start(col("create_time"))).alias("weeks"))
    homes = data.with_plate(data.current("home")).select(
        "plate_id", "mac", lit(True).alias("lives_here")
    )

    recent_weeks = transform(
        "weeks",
        lambda week: array(*(week + 7 * offset for offset in range(_RECENT_WEEKS))),
    )
    prospects = visitors.join(homes, ["plate_id", "mac"], "left")
    prospects = prospects.withColumn(
        "week_start", explode(array_distinct(flatten(recent_weeks)))
    )
    has_visit = array_contains("weeks", col("week_start"))
    flags = {
        "prospects": has_visit,
        "new_prospects": col("week_start") == array_min("weeks"),
        "local_prospects": has_visit & col("lives_here"),
        "recent_prospects": lit(True),
    }
    return prospects.select(
        *_PLATE_WEEK_KEYS,
        *(flag.cast("int").alias(name) for name, flag in flags.items())
    )
