"""Parse coordinate columns into fixed-point units and convert them back to degrees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from areajoin.functions.coordinates import parse_coordinate, to_decimal
from areajoin.functions.geometry import Point
from areajoin.functions.grid import cell_id_at
from areajoin.plans.expressions import built_once, column, compute_once


def with_position(
    df: DataFrame, lng_col: str, lat_col: str, prefix: str = ""
) -> DataFrame:
    """Add ``<prefix>x`` and ``<prefix>y`` in fixed-point units. Both are null if either coordinate is invalid."""
    parsed = compute_once(
        df,
        _lng=_parse_coordinate_column(lng_col),
        _lat=_parse_coordinate_column(lat_col),
    )
    x = expr("IF(_lat IS NULL, NULL, _lng)")
    y = expr("IF(_lng IS NULL, NULL, _lat)")
    return parsed.withColumns({f"{prefix}x": x, f"{prefix}y": y}).drop("_lng", "_lat")


def require_batch_input(points: DataFrame) -> None:
    """Reject streaming input.

    Joins to a large catalog scan the points twice, so a stream would start failing once its catalog grew.
    """
    if points.isStreaming:
        raise ValueError(
            "A stream is located batch by batch: use locate_stream or foreachBatch"
        )


def units_to_degrees(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the given columns from fixed-point units to exact decimal degrees."""
    return df.withColumns({name: to_decimal(col(name)) for name in columns})


@built_once
def position_cell(prefix: str, shift: int) -> Column:
    """Return the ID of the grid cell containing the point (``<prefix>x``, ``<prefix>y``)."""
    return cell_id_at(Point.named(prefix), shift)


@built_once
def _parse_coordinate_column(name: str) -> Column:
    return parse_coordinate(column(name))
