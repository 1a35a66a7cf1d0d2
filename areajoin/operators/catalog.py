"""Area catalogs: build rings, edges and bounding circles from tables with one vertex per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    posexplode,
    sort_array,
    struct,
    when,
)

from areajoin.functions.circles import bounding_circle
from areajoin.functions.coordinates import to_float
from areajoin.functions.geometry import Box
from areajoin.functions.rings import (
    drawn_edges,
    is_ring,
    ring_bounding_box,
    ring_edges,
    vertices_from_text,
)
from areajoin.operators.positions import with_position
from areajoin.plans.expressions import built_once, column, compute_once
from areajoin.plans.partitions import ensure_parallelism


def assemble_rings(
    vertices: DataFrame,
    key_col: str,
    lng_col: str = "lng",
    lat_col: str = "lat",
    order_col: str = "sort_id",
) -> DataFrame:
    """Aggregate vertices into one row per area, with its key and its ``ring``.

    Vertices are sorted by ``order_col`` (nulls first), then x, then y, so the result is independent of input order.
    Null keys are dropped, as is any area with an invalid vertex: skipping only that vertex would silently
    change the area's shape.
    """
    renamed = vertices.select(
        *map(column, (key_col, lng_col, lat_col, order_col))
    ).toDF("key", "lng", "lat", "place")
    keyed = ensure_parallelism(renamed.filter("key IS NOT NULL"), "key", least_bytes=0)
    sorted_vertices = sort_array(
        collect_list(struct("place", struct("x", "y").alias("vertex")))
    )
    return (
        with_position(keyed, "lng", "lat")
        .groupBy("key")
        .agg(
            sorted_vertices["vertex"].alias("ring"),
            (count("x") == count("*")).alias("usable"),
        )
        .filter("usable")
        .select(col("key").alias(key_col), "ring")
    )


def with_ring_from_text(df: DataFrame, text_col: str) -> DataFrame:
    """Add a ``ring`` parsed from a column of ``x,y;x,y`` text; null if the text is empty or malformed."""
    parsed = compute_once(df, _vertices=_parse_vertex_column(text_col))
    return parsed.withColumn(
        "ring", when(is_ring(col("_vertices")), col("_vertices"))
    ).drop("_vertices")


def with_bounding_circle(rings: DataFrame) -> DataFrame:
    """Add each ring's bounding ``circle``: centred on its bounding box, with half the diagonal as radius."""
    box_cols, circle = _bounding_circle_exprs()
    return rings.select("*", *box_cols).select(*map(column, rings.columns), circle)


def bounding_circles(rings: DataFrame) -> DataFrame:
    """Replace each ring with its bounding ``circle``."""
    return with_bounding_circle(rings).drop("ring")


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode each ring into one row per edge (``x1``, ``y1``, ``x2``, ``y2``). Repeated vertices add no edges."""
    return rings.select(
        *(name for name in rings.columns if name != "ring"), _inline_edges()
    )


def numbered_edges(rings: DataFrame) -> DataFrame:
    """Explode each ring into one row per edge, including zero-length edges, with a 1-based ``edge_no``."""
    other_cols = [name for name in rings.columns if name != "ring"]
    edges = rings.select(
        *other_cols, posexplode(ring_edges(col("ring"))).alias("_place", "_edge")
    )
    return edges.select(*other_cols, (col("_place") + 1).alias("edge_no"), "_edge.*")


@built_once
def _inline_edges() -> Column:
    return inline(drawn_edges(col("ring")))


@built_once
def _parse_vertex_column(name: str) -> Column:
    return vertices_from_text(column(name))


@built_once
def _bounding_circle_exprs() -> tuple[list[Column], Column]:
    float_box = Box(*map(to_float, ring_bounding_box(col("ring"))))
    return float_box.columns("_"), bounding_circle(Box.named("_")).alias("circle")
