"""Run all area assignment and backfill jobs in order, with support for resuming an interrupted run."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, explode, lit, nullif

from areajoin.dataset import NO_CYCLE, NO_PLATE, Dataset, Source
from areajoin.jobs import devices, projects, visitors
from areajoin.operators.groups import union_tables, sum_per_key
from areajoin.plans.lineage import new_folder
from areajoin.sources.journal import Journal
from areajoin.sources.schemas import COLUMNS, LEDGERS, validate_inputs
from areajoin.sources.snapshots import SnapshotStore
from areajoin.sources.tables import TableStore
from areajoin.sources.warehouse import Warehouse

INPUT_TABLES = tuple(table for table in COLUMNS if table != "site_fences")


class Refresh:
    """A resumable refresh of all eight output tables.

    Args:
        target: destination for the located sightings and consume cycle tables, and for the workplaces unless the
            session configures a relational database.
        store: holds the project table and the ledgers to update.
        journal_folder: records the completed jobs. Pass the same folder to resume, or a new one to start over.
    """

    def __init__(
        self,
        data: Dataset,
        target: TableStore,
        store: projects.UpdatableStore,
        journal_folder: str,
    ):
        self._data = data
        self._target = target
        self._store = store
        self._journal_folder = journal_folder
        self._jobs: dict[str, Callable[[], object]] = {
            "visitors": lambda: visitors.publish_visitor_plates(data, target),
            "workplaces": lambda: devices.deliver_workplaces(data, target),
            "home_cycles": lambda: devices.publish_consume_cycle(data, target, "home"),
            "work_cycles": lambda: devices.publish_consume_cycle(data, target, "work"),
            "projects": lambda: projects.update_stored_tables(data, store),
        }

    def run(self, stop_after: str | None = None) -> list[str]:
        """Validate the inputs, run the pending jobs and return their names."""
        job_names = list(self._jobs)
        selected = (
            job_names[: job_names.index(stop_after) + 1] if stop_after else job_names
        )
        validate_inputs(self._input, INPUT_TABLES, unused=["update_date"])
        journal = Journal(self._data.spark, self._journal_folder)
        pending = [
            name for name in selected if name not in journal.latest.get("finished", [])
        ]
        for name in pending:
            self._jobs[name]()
            journal.record({"finished": [*journal.latest.get("finished", []), name]})
        return pending

    def summary(self) -> DataFrame:
        """Count the total rows, rows assigned to an area, and distinct areas in each output table."""
        plate = nullif("plate_id", lit(NO_PLATE)).cast("string").alias("area")
        cycle = nullif("consume_cycle", lit(NO_CYCLE)).alias("area")
        read_target = self._target.read
        read_store = self._store.read
        read_workplaces = devices.workplace_store(self._data.spark, self._target).read
        areas = (
            {visitors.LOCATED_TABLE: read_target(visitors.LOCATED_TABLE).select(plate)}
            | {
                devices.WORKPLACE_TABLE: read_workplaces(
                    devices.WORKPLACE_TABLE
                ).select(plate)
            }
            | {
                name: read_target(name).select(cycle)
                for name in devices.CYCLE_TABLES.values()
            }
            | {
                name: read_store(name).select(plate)
                for name in (projects.PROJECT_TABLE, *LEDGERS)
            }
        )
        by_table = union_tables(areas).groupBy("table_name")
        counts = by_table.agg(
            count("*").alias("row_count"),
            count("area").alias("placed_rows"),
            count_distinct("area").alias("areas"),
        )
        table_names = self._data.spark.range(1).select(
            explode(lit(list(areas))).alias("table_name")
        )
        return sum_per_key(["table_name"], counts, table_names)

    def _input(self, table: str) -> DataFrame:
        """Read an input table. The workplace job needs ``plates`` in the source, even if the store has a copy."""
        return (
            self._data
            if table == "plates"
            else projects.as_stored(self._data, self._store)
        ).table(table)


def refresh_all_outputs(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh the output tables in two runs (the plate jobs, then the rest) and return their summary."""
    folder = new_folder(spark, "refresh")
    warehouse = Warehouse.create(spark)

    def create_job() -> Refresh:
        data = Dataset(spark, source)
        return Refresh(
            data,
            warehouse,
            SnapshotStore(spark, f"{folder}/tables", data.source),
            f"{folder}/journal",
        )

    create_job().run(stop_after="workplaces")
    resumed_job = create_job()
    resumed_job.run()
    return resumed_job.summary()
