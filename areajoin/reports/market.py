"""Housing market reports by area."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    lag,
    posexplode,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from areajoin.dataset import Dataset, Source, is_located, source_projects
from areajoin.functions.coordinates import to_double
from areajoin.functions.geometry import Box, Point, distance, squared_distance
from areajoin.jobs.projects import backfilled_projects, is_incomplete, ledger_areas
from areajoin.operators.groups import exact_median, sum_per_key, top_per_key, drop_nulls
from areajoin.operators.neighbours import NeighbourSearch
from areajoin.plans.joins import size_aware_join
from areajoin.plans.lineage import materialize


def valid_sales(dataset: Dataset) -> DataFrame:
    """Return deals with a non-null date and a positive amount and floor area, which excludes cancellations."""
    return dataset.table("deal_info").filter(
        "deal_date IS NOT NULL AND amount > 0 AND floor_area > 0"
    )


def unit_price(
    amount_col: str = "amount", floor_area_col: str = "floor_area"
) -> Column:
    """Return the price per square metre, or null if the floor area is zero or null."""
    return try_divide(
        col(amount_col).cast("double"), col(floor_area_col).cast("double")
    )


def plate_market_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly deals, price, new supply, stock and months of stock per plate from the backfilled ledgers."""
    dataset = Dataset(spark, source)
    ledger_lookup = ledger_areas(backfilled_projects(dataset))

    def select_monthly_measures(
        ledger: DataFrame, date_col: str, *measures: str
    ) -> DataFrame:
        located = ledger_lookup.apply(
            drop_nulls(ledger, date_col), is_incomplete()
        ).filter(is_located())
        return located.selectExpr(
            "plate_id", f"trunc({date_col}, 'month') AS month_start", *measures
        )

    monthly_totals = sum_per_key(
        ["plate_id", "month_start"],
        select_monthly_measures(
            valid_sales(dataset),
            "deal_date",
            "1 AS deals",
            "floor_area AS sold_area",
            "amount AS sold_amount",
        ),
        select_monthly_measures(
            dataset.table("supply_info"), "supply_date", "units AS supplied_units"
        ),
        select_monthly_measures(
            dataset.table("marketable_info"), "stock_date", "units AS stock_units"
        ),
    )
    return monthly_totals.withColumns(
        {
            "unit_price": unit_price("sold_amount", "sold_area"),
            "months_of_stock": try_divide("stock_units", "deals"),
        }
    )


def cycle_deal_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each consume cycle's quarterly median price per square metre and its quarter-over-quarter ratio."""
    dataset = Dataset(spark, source)
    projects = dataset.cycle_locator.assign(
        source_projects(dataset.projects(), "x", "y"), "cycle_name"
    )
    project_cycles = drop_nulls(projects, "cycle_name").select(
        "source_project_id", "cycle_name"
    )
    quarter = trunc("deal_date", "quarter").alias("quarter_start")
    deals = valid_sales(dataset).select(
        "source_project_id", quarter, unit_price().alias("price")
    )
    medians = exact_median(
        size_aware_join(deals, project_cycles, ["source_project_id"]),
        ["cycle_name", "quarter_start"],
        "price",
    )

    cycle_window = Window.partitionBy("cycle_name").orderBy("quarter_start")
    is_consecutive_quarter = add_months(
        lag("quarter_start").over(cycle_window), 3
    ) == col("quarter_start")
    return medians.select(
        "cycle_name",
        "quarter_start",
        col("count").alias("deals"),
        col("median").alias("median_price"),
        when(
            is_consecutive_quarter, col("median") / lag("median").over(cycle_window)
        ).alias("price_ratio"),
    )


def project_comparables(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Compare each project's quarterly price with the ``count`` nearest other projects with sales in that quarter."""
    project_prices = materialize(_quarterly_prices(Dataset(spark, source)))
    location_keys = ["quarter_start", "x", "y"]
    query_point = Point.named()
    site_point = Point.named("site_")
    # Projects at the same position share a neighbour list, so fetch one extra to allow for the self-match.
    num_neighbours = count + 1
    sites = top_per_key(
        project_prices, location_keys, ["id"], num_neighbours, "place"
    ).drop("place")
    sites = sites.toDF(*(f"site_{name}" for name in sites.columns)).select(
        "*", *Box.at(site_point).columns()
    )
    search = NeighbourSearch(
        project_prices.select(*location_keys).distinct(),
        sites,
        num_neighbours,
        scope=location_keys[:1],
        few=16 * num_neighbours,
    )

    neighbours = search.ranked(
        [squared_distance(query_point, site_point), "site_id"], "place"
    )
    neighbour_struct = struct(
        "place",
        "site_id",
        to_double(distance(query_point, site_point)).alias("distance"),
        "site_price",
    )
    neighbour_lists = neighbours.groupBy(*location_keys).agg(
        sort_array(collect_list(neighbour_struct)).alias("nearest")
    )
    comparables = F.slice(
        F.filter("nearest", lambda neighbour: neighbour.site_id != col("id")), 1, count
    )
    return (
        size_aware_join(project_prices, neighbour_lists, location_keys)
        .select("*", posexplode(comparables).alias("before", "other"))
        .selectExpr(
            "id AS project_id",
            "quarter_start",
            "before + 1 AS comparable_rank",
            "other.site_id AS comparable_id",
            "other.distance",
            "price",
            "other.site_price AS comparable_price",
        )
    )


def _quarterly_prices(dataset: Dataset) -> DataFrame:
    """Return each project's ``id``, position and ``price`` per quarter with sales, excluding projects at (0, 0)."""
    projects = source_projects(dataset.projects(), "x", "y").filter(
        ~Point.named().is_origin()
    )
    sales_by_quarter = valid_sales(dataset).groupBy(
        "source_project_id", trunc("deal_date", "quarter").alias("quarter_start")
    )
    totals = sales_by_quarter.agg(
        F.sum("amount").alias("amount"), F.sum("floor_area").alias("floor_area")
    )
    project_sales = totals.join(projects, "source_project_id")
    return project_sales.select(
        "quarter_start", "id", "x", "y", unit_price().alias("price")
    )
