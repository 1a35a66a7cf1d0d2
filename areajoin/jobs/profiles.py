"""Maintain each device's current profile and home location history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, when

from areajoin.dataset import LOCATION_TYPES, Dataset, Source, date_desc_sort_key
from areajoin.operators.groups import first_per_key, union_tables, drop_nulls
from areajoin.operators.positions import with_position
from areajoin.sources.snapshots import SnapshotTable
from areajoin.sources.tables import TableStore
from areajoin.sources.upserts import UpsertTable
from areajoin.sources.warehouse import Warehouse

HISTORY_TABLE = "device_home_history"


class DeviceProfiles:
    """A stored table with one row per device: the date, plate and consume cycle of its home and workplace.

    The position of each selected estimate is also stored as a tie-breaker for later batches, which makes
    merges idempotent and order-independent.
    """

    def __init__(self, data: Dataset, folder: str):
        self._data = data
        self.table = SnapshotTable(data.spark, folder, bucket_column="mac")

    def merge(self, homes: DataFrame, workplaces: DataFrame) -> None:
        """Atomically upsert device profiles from a batch of estimates."""
        estimates = union_tables(
            {
                "home": _get_valid_estimates(homes, "home"),
                "work": _get_valid_estimates(workplaces, "work"),
            },
            "place",
        )
        type_filters = {
            location_type: col("place") == location_type
            for location_type in LOCATION_TYPES
        }
        # Grouping by device alone co-locates its home and workplace, so combining them into one row needs no shuffle.
        latest = first_per_key(
            estimates, ["mac"], ["age", "x", "y"], subsets=list(type_filters.values())
        )
        located = self._data.with_nearest_cycle(self._data.with_plate(latest), "cycle")
        location = struct(
            "age", "x", "y", col("update_date").alias("date"), "plate_id", "cycle"
        )
        batch = located.select(
            "mac",
            *(
                when(type_filters[location_type], location).alias(location_type)
                for location_type in LOCATION_TYPES
            ),
        )
        UpsertTable(self.table, ["mac"], _get_latest_per_device).upsert(batch)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "mac",
            *(
                field
                for location_type in LOCATION_TYPES
                for field in _output_columns(location_type)
            ),
        )


def _get_latest_per_device(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("mac").agg(
        *(F.min(location_type).alias(location_type) for location_type in LOCATION_TYPES)
    )


def _get_valid_estimates(estimates: DataFrame, location_type: str) -> DataFrame:
    valid = drop_nulls(
        with_position(
            estimates, f"{location_type}_longitude", f"{location_type}_latitude"
        ),
        "mac",
        "x",
    )
    return valid.select(
        "mac", date_desc_sort_key("update_date").alias("age"), "x", "y", "update_date"
    )


def _output_columns(location_type: str) -> list[Column]:
    return [
        col(location_type)[name].alias(f"{location_type}_{name}")
        for name in ("date", "plate_id", "cycle")
    ]


def publish_home_history(data: Dataset, target: TableStore) -> DataFrame:
    """Overwrite ``device_home_history`` with one row per device and continuous period in a home plate (SCD Type 2)."""
    estimates = drop_nulls(data.estimates("home"), "mac", "update_date", "x").select(
        "mac", "update_date", "x", "y"
    )
    # Deduplicate by device and date to bound the window partition size, however many estimates a device has.
    homes = data.with_plate(
        first_per_key(estimates, ["mac", "update_date"], ["x", "y"])
    )
    device_window = Window.partitionBy("mac").orderBy("update_date")
    with_previous = homes.withColumn(
        "previous_plate_id", lag("plate_id").over(device_window)
    )
    periods = with_previous.filter(
        "plate_id IS DISTINCT FROM previous_plate_id"
    ).select(
        "mac",
        col("update_date").alias("valid_from"),
        lead("update_date").over(device_window).alias("valid_to"),
        "plate_id",
        "previous_plate_id",
    )
    return target.overwrite(HISTORY_TABLE, periods)


def device_home_history(spark: SparkSession, source: Source) -> DataFrame:
    """Publish and return each device's periods of residence by plate, showing which devices moved and when."""
    return publish_home_history(Dataset(spark, source), Warehouse.create(spark))
