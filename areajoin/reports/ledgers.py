"""Project backfill audits: pending changes, unresolved rows and drift in skipped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from areajoin.dataset import NO_PLATE, Dataset, Source, is_located, source_projects
from areajoin.jobs.projects import (
    PROJECT_TABLE,
    area_overview,
    is_incomplete,
    ledger_areas,
    locate_projects,
    project_areas,
    project_is_due,
)
from areajoin.operators.groups import drop_nulls
from areajoin.plans.joins import size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.sources.schemas import AREA_COLUMNS, LEDGERS


def backfill_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the backfill and return the old and new value of every field it would change."""
    dataset = Dataset(spark, source)
    projects = area_overview({PROJECT_TABLE: dataset.table(PROJECT_TABLE)})
    project_lookup = project_areas(dataset, locate_projects(dataset))
    ledger_lookup = ledger_areas(project_lookup.apply(projects, project_is_due()))
    updates = project_lookup.preview(projects, project_is_due())
    updates = updates.unionByName(
        ledger_lookup.preview(_ledger_rows(dataset), is_incomplete())
    )

    change_structs = (
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("old_value"),
            col("replacement")[name].cast("string").alias("new_value"),
        )
        for name in AREA_COLUMNS
    )
    return updates.select("table_name", "id", inline(array(*change_structs))).filter(
        "old_value IS DISTINCT FROM new_value"
    )


def backfill_unresolved(spark: SparkSession, source: Source) -> DataFrame:
    """List the project and ledger rows that remain incomplete after the backfill, with the reason."""
    dataset = Dataset(spark, source)
    projects = materialize(
        dataset.plate_index.assign(dataset.projects(), "found_plate")
    )
    project_plates = projects.select(
        "id", coalesce("found_plate", lit(NO_PLATE)).alias("plate_id")
    )

    districts = dataset.table("districts").select(
        "district_id", lit(True).alias("district_listed")
    )
    plates = dataset.table("plates").join(districts, "district_id", "left")
    plates = plates.selectExpr(
        "plate_id AS found_plate", "true AS plate_listed", "district_listed"
    )
    project_reason = (
        when(~project_is_due(), "not_due")
        .when(col("x").isNull(), "no_position")
        .when(col("found_plate").isNull(), "no_plate")
        .when(col("plate_listed").isNull(), "unknown_plate")
        .when(col("district_listed").isNull(), "unknown_district")
        .otherwise("null_name")
    )
    projects_with_reason = projects.join(plates, "found_plate", "left").withColumn(
        "reason", project_reason
    )
    updated_projects = project_areas(dataset, project_plates).apply(
        projects_with_reason, project_is_due()
    )

    ledger_reason = (
        when(col("source_project_id").isNull(), "null_source")
        .when(~col("matched"), "unknown_source")
        .otherwise("incomplete_project")
    )
    ledgers = ledger_areas(updated_projects).apply(
        _ledger_rows(dataset).filter(is_incomplete()), lit(True), flag="matched"
    )

    null_count = sum(col(name).isNull().cast("int") for name in AREA_COLUMNS).alias(
        "null_columns"
    )
    ledger_results = ledgers.select(
        "table_name", "id", ledger_reason.alias("reason"), null_count
    )
    return ledger_results.union(
        updated_projects.select(lit(PROJECT_TABLE), "id", "reason", null_count)
    ).filter("null_columns > 0")


def project_area_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find projects with stale area values that the backfill skips and therefore propagates to the ledgers.

    ``drift`` is the first mismatch between the stored and recomputed values: ``plate``, ``district`` or ``name``.
    """
    dataset = Dataset(spark, source)
    skipped = project_areas(dataset, locate_projects(dataset)).preview(
        dataset.table(PROJECT_TABLE), ~project_is_due()
    )
    mismatches = {
        name: ~col(name).eqNullSafe(col("replacement")[name]) for name in AREA_COLUMNS
    }
    drift = (
        when(mismatches["plate_id"], "plate")
        .when(mismatches["district_id"], "district")
        .when(mismatches["plate_name"] | mismatches["district_name"], "name")
    )
    drifted = skipped.withColumn("drift", drift).filter("drift IS NOT NULL")
    return drifted.selectExpr(
        "id",
        "plate_id AS stored_plate_id",
        "replacement.plate_id AS located_plate_id",
        "drift",
    )


def ledger_area_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find complete ledger rows, which the backfill skips, whose plate differs from their project's computed plate."""
    dataset = Dataset(spark, source)
    projects = dataset.with_plate(source_projects(dataset.projects(), "x", "y")).filter(
        is_located()
    )
    projects = projects.selectExpr(
        "source_project_id", "id AS project_id", "plate_id AS located_plate_id"
    )
    joined = size_aware_join(
        _ledger_rows(dataset).filter(~is_incomplete()), projects, ["source_project_id"]
    )
    drifted = joined.filter("plate_id != located_plate_id")
    return drifted.selectExpr(
        "table_name",
        "id",
        "project_id",
        "plate_id AS stored_plate_id",
        "located_plate_id",
    )


def source_project_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate source project IDs, with the selected project and the number of ledger rows relying on it."""
    dataset = Dataset(spark, source)
    join_key = "source_project_id"
    projects = dataset.with_plate(drop_nulls(dataset.projects(), join_key))
    conflicts = projects.groupBy(join_key).agg(
        count("*").alias("projects"),
        F.min("id").alias("chosen_id"),
        min_by("plate_id", "id").alias("chosen_plate_id"),
        count_distinct(when(is_located(), col("plate_id"))).alias("distinct_plates"),
    )
    incomplete_counts = (
        _ledger_rows(dataset)
        .filter(is_incomplete())
        .groupBy(join_key)
        .agg(count("*").alias("exposed_rows"))
    )
    return (
        conflicts.filter("projects > 1")
        .join(incomplete_counts, join_key, "left")
        .fillna({"exposed_rows": 0})
    )


def _ledger_rows(dataset: Dataset) -> DataFrame:
    return area_overview({name: dataset.table(name) for name in LEDGERS})
