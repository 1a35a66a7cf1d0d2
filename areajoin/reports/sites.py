"""Sales site visitor reports: home locations, geofence entries and exits, and overlap between sites."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from areajoin.dataset import Dataset, Source, is_located
from areajoin.functions.clock import seconds_between
from areajoin.operators.cooccurrence import count_shared_members
from areajoin.operators.groups import top_per_key, drop_nulls
from areajoin.operators.timeline import Timeline
from areajoin.plans.joins import measure, size_aware_join
from areajoin.plans.lineage import materialize


def site_visitor_origins(
    spark: SparkSession, source: Source, top_n: int = 5
) -> DataFrame:
    """Return each site's ``top_n`` home plates by visitor count, with their share of its visitors."""
    data = Dataset(spark, source)
    visitors = drop_nulls(
        data.table("visitor_map").selectExpr("case_id", "user_mac AS mac"),
        "case_id",
        "mac",
    )
    homes = (
        data.with_plate(data.current("home"))
        .filter(is_located())
        .select("mac", "plate_id")
    )
    share = col("visitors") / F.sum("visitors").over(Window.partitionBy("case_id"))
    origins = size_aware_join(visitors.distinct(), homes, ["mac"]).groupBy(
        "case_id", "plate_id"
    )
    origins = origins.agg(count("*").alias("visitors")).withColumn(
        "visitor_share", share
    )
    top_origins = top_per_key(
        origins, ["case_id"], [desc("visitors"), "plate_id"], top_n, "origin_rank"
    )
    enriched = top_origins.join(data.table("plates"), "plate_id", "left")
    return enriched.select(
        "case_id", "origin_rank", "plate_id", "plate_name", "visitors", "visitor_share"
    )


def site_shared_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of competing sites whose geofences were entered by at least two of the same devices."""
    data = Dataset(spark, source)
    fence_index = data.own_fence_index
    sightings = data.sightings("user_mac", "case_id", "x").select(
        "user_mac", "case_id", "x", "y"
    )
    visitors = fence_index.counted_matches(sightings, "copies").selectExpr(
        "case_id AS `group`", "user_mac AS member"
    )
    visitors = materialize(visitors.distinct())

    pairs = count_shared_members(visitors)
    device_counts = measure(visitors.groupBy("group").count())
    for side in "ab":
        pairs = size_aware_join(
            pairs.withColumnRenamed(f"group_{side}", "group"), device_counts, ["group"]
        )
        pairs = pairs.withColumnsRenamed(
            {"group": f"case_{side}", "count": f"devices_{side}"}
        )
    return pairs.selectExpr(
        "case_a",
        "case_b",
        "shared AS shared_devices",
        "shared / (devices_a + devices_b - shared) AS overlap_share",
    )


def site_entries_exits(spark: SparkSession, source: Source) -> DataFrame:
    """Return geofence entry and exit events per device and site, with the dwell time on each exit."""
    data = Dataset(spark, source)
    visit_keys = ["user_mac", "case_id"]
    timeline = Timeline(data.table("visitor_map"), visit_keys, ["create_time"])
    sightings = data.sightings(*visit_keys, "create_time", "x").select(
        *visit_keys, "create_time", "x", "y"
    )
    sightings = data.own_fence_index.assign(sightings, "fence_id")

    is_inside = col("inside")
    states = sightings.groupBy(*visit_keys, "create_time").agg(
        (count("fence_id") > 0).alias("inside")
    )
    states = timeline.with_previous(states, ["inside"], "before")
    transitions = states.filter(
        is_inside != coalesce("before.inside", lit(False))
    ).drop("before")
    dwell_seconds = seconds_between(col("entry.create_time"), col("create_time")).cast(
        "double"
    )
    return timeline.with_previous(transitions, ["create_time"], "entry").select(
        *visit_keys,
        col("create_time").alias("event_time"),
        when(is_inside, "enter").otherwise("exit").alias("event_kind"),
        when(~is_inside, dwell_seconds).alias("seconds_inside"),
    )
