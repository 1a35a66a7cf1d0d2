"""Command-line interface with one subcommand per job, plus ``report`` to run any analysis or model."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from areajoin import models, reports
from areajoin.dataset import Dataset, Source
from areajoin.jobs import (
    catalogs,
    deals,
    demand,
    devices,
    geojson,
    profiles,
    projects,
    reach,
    visitors,
)
from areajoin.jobs.incremental import FootfallTables
from areajoin.jobs.intake import load_deliveries
from areajoin.jobs.redraw import relocate_sightings
from areajoin.jobs.refresh import Refresh
from areajoin.jobs.tagging import Tagging
from areajoin.operators.catalog import assemble_rings
from areajoin.session import session_builder
from areajoin.sources import files
from areajoin.sources.jdbc import JdbcDatabase
from areajoin.sources.snapshots import SnapshotStore
from areajoin.sources.warehouse import Warehouse
from areajoin.streaming.deals import BackfilledDeals
from areajoin.streaming.runner import read_file_stream
from areajoin.streaming.sightings import (
    CycleVisits,
    FenceAlerts,
    HourlyFootfall,
    LastPositions,
    LocatedSightings,
)

STREAMS = {
    "located-sightings": LocatedSightings,
    "hourly-footfall": HourlyFootfall,
    "last-positions": LastPositions,
    "cycle-visits": CycleVisits,
    "fence-alerts": FenceAlerts,
    "backfilled-deals": BackfilledDeals,
}


def discover_reports() -> dict[str, Callable[[SparkSession, Source], DataFrame]]:
    """Return the report and model functions whose first parameters are ``spark`` and ``source``, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (reports, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


class Commands:
    """Each public method is a subcommand, and its parameters are the subcommand's options."""

    def __init__(self, dataset: Dataset, warehouse: Warehouse):
        self._spark = dataset.spark
        self._data = dataset
        self._warehouse = warehouse

    def visitors(self) -> None:
        """Publish every sighting with the plate that contains it."""
        visitors.publish_visitor_plates(self._data, self._warehouse)

    def workplaces(self) -> None:
        """Publish every workplace with its plate and district, to the JDBC database if one is configured."""
        devices.deliver_workplaces(self._data, self._warehouse)

    def cycles(self) -> None:
        """Publish every home, then every workplace, with its nearest consume cycle."""
        devices.publish_consume_cycles(self._data, self._warehouse)

    def projects(self, state: str | None = None) -> None:
        """Backfill the projects and ledgers in the JDBC database if configured, or as snapshots in the state folder."""
        projects.update_stored_tables(self._data, self._project_store(state))

    def refresh(self, state: str, run: str) -> DataFrame:
        """Run the visitors, workplaces, cycles and projects jobs in order, skipping any this run has completed."""
        job = Refresh(
            self._data,
            self._warehouse,
            self._project_store(state),
            f"{state}/runs/{run}",
        )
        job.run()
        return job.summary()

    def tag(self, settings: str) -> None:
        """Tag a table of positions with areas from vertex tables, as configured in a JSON settings file."""
        Tagging.from_json(files.read_text(self._spark, settings)).run(
            self._data.source, self._warehouse
        )

    def catalogs(self) -> None:
        """Publish the plate, cycle and fence outlines, along with their defects and quarantined rows."""
        catalogs.publish_plate_catalog(self._data, self._warehouse)
        catalogs.publish_cycle_catalog(self._data, self._warehouse)
        self._warehouse.overwrite(
            "catalog_defects", catalogs.validate_vertices(self._data, self._warehouse)
        )
        self._warehouse.overwrite(
            "fence_catalog", catalogs.validate_fences(self._data, self._warehouse)
        )

    def export_outlines(self, output: str) -> None:
        """Export the plate, cycle and fence outlines to a new folder as GeoJSON, and list the rejected ones."""
        geojson.export_outlines(
            geojson.get_all_outlines(self._data), output, self._warehouse
        )

    def load_outlines(self, inbox: str) -> None:
        """Load GeoJSON outlines into a vertex table, quarantining lines that are not valid outlines."""
        geojson.load_outlines(self._spark, inbox, self._warehouse)

    def clean_deals(self) -> None:
        """Split the deals into a clean table and a table of duplicates, cancellations and price outliers."""
        deals.clean_deals(self._data, self._warehouse)

    def demand(self) -> None:
        """Publish weekly sales-site visitors alongside sales for each plate."""
        demand.publish_weekly_demand(self._data, self._warehouse)

    def screen(self) -> None:
        """Split the sightings into a clean, located table and a quarantine table."""
        visitors.validate_sightings(self._data, self._warehouse)

    def intake(self, inbox: str, output: str) -> DataFrame:
        """Ingest and locate daily JSON Lines deliveries, quarantining malformed records."""
        return load_deliveries(self._data, inbox, output)

    def footfall(self, state: str) -> None:
        """Incrementally update the located sightings and daily footfall in the state folder from new loads."""
        FootfallTables(self._data, state).catch_up(self._data.table("visitor_map"))

    def redraw(self, state: str, old_vertices: str) -> DataFrame:
        """Update the footfall command's tables after plate boundaries change."""
        tables = FootfallTables(self._data, state)
        old_rings = assemble_rings(self._data.table(old_vertices), "plate_id")
        reassignments = relocate_sightings(
            tables.located, old_rings, self._data.plate_rings
        )
        tables.revise_daily()
        return reassignments

    def profiles(self, state: str) -> None:
        """Merge the home and workplace estimates into the device profiles in the state folder."""
        device_profiles = profiles.DeviceProfiles(self._data, state)
        device_profiles.merge(
            self._data.table("device_home"), self._data.table("device_work")
        )

    def history(self) -> None:
        """Publish each device's home plate history, with one row per period of residence."""
        profiles.publish_home_history(self._data, self._warehouse)

    def reach(self) -> None:
        """Publish daily summaries per plate, and roll them up into trailing seven-day distinct device counts."""
        summaries = reach.publish_day_summaries(self._data, self._warehouse)
        self._warehouse.overwrite(
            "plate_reach", reach.estimate_trailing_reach(summaries)
        )

    def stream(
        self, stream: str, inbox: str, state: str, every: str | None = None
    ) -> None:
        """Run a streaming job that updates a table in the state folder from Parquet files arriving in the inbox."""
        job = STREAMS[stream](self._data, state)
        job.start(
            read_file_stream(self._spark, inbox, job.input_table), every
        ).awaitTermination()

    def report(self, report: str, table: str | None = None) -> DataFrame:
        """Run an analysis or model, and show the result or publish it as a table."""
        result = discover_reports()[report](self._spark, self._data.source)
        return self._warehouse.overwrite(table, result) if table else result

    def _project_store(self, state_dir: str | None) -> SnapshotStore | JdbcDatabase:
        if database := JdbcDatabase.configured(self._spark):
            return database
        if state_dir is None:
            raise ValueError(
                "Give --state, or configure the database that holds the projects"
            )
        return SnapshotStore(self._spark, f"{state_dir}/tables", self._data.source)


_OPTION_HELP = {
    "state": "shared folder in which the job keeps its tables and progress between runs",
    "run": "name of this run, such as its date; give the same name to resume",
    "inbox": "folder in which files arrive",
    "output": "folder to write to",
    "old_vertices": "input table with the plate vertices from before the redraw",
    "every": "interval such as '1 minute'; without it, the stream stops once it has caught up",
    "settings": "JSON file that names the input, the output and the tags",
    "table": "managed table to replace with the result",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="areajoin", description="Place located records in named areas."
    )
    parser.add_argument(
        "--database",
        default="default",
        help="database of the session catalog to work in",
    )
    parser.add_argument(
        "--input",
        help="folder with one <table>.parquet per input, read instead of the database",
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    choices = {"stream": list(STREAMS), "report": sorted(discover_reports())}
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subcommand = subcommands.add_parser(
            name.replace("_", "-"), help=method.__doc__, description=method.__doc__
        )
        subcommand.set_defaults(command=method)
        for option in list(inspect.signature(method).parameters.values())[1:]:
            if option.name in choices:
                subcommand.add_argument(
                    option.name,
                    choices=choices[option.name],
                    metavar="name",
                    help="%(choices)s",
                )
            else:
                flag = f"--{option.name.replace('_', '-')}"
                required = option.default is option.empty
                subcommand.add_argument(
                    flag, required=required, help=_OPTION_HELP[option.name]
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, and show the summary that it returns, if any."""
    options = vars(build_parser().parse_args(argv))
    command, database, input_dir = (
        options.pop(name) for name in ("command", "database", "input")
    )
    spark = spark or session_builder(f"areajoin {command.__name__}").getOrCreate()
    warehouse = Warehouse(spark, database)
    summary = command(
        Commands(Dataset(spark, input_dir or warehouse), warehouse), **options
    )
    if summary is not None:
        summary.show(truncate=60)
