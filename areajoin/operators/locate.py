"""Convenience wrappers around the containment and nearest-area joins for tables with longitude and latitude columns."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType

from areajoin.functions.keys import KeyType, key_or_default
from areajoin.operators.catalog import bounding_circles, with_bounding_circle
from areajoin.operators.containment import AreaIndex
from areajoin.operators.nearest import CircleLocator
from areajoin.operators.positions import with_position
from areajoin.plans.expressions import column

type Locator = AreaIndex | CircleLocator


def locate(
    rows: DataFrame,
    locator: Locator,
    lng: str,
    lat: str,
    out: str,
    miss: int | str | None = None,
    key_type: KeyType | None = None,
) -> DataFrame:
    """Return each row exactly once, with ``out`` set to the key matched by ``locator``, or ``miss`` if unmatched.

    An existing column named ``out`` is replaced in place. The coordinates may be strings or numbers.

    The area is selected using the catalog's original keys. ``key_type`` then casts the key to a string or an integer
    (0 for non-numeric keys), and ``miss`` defaults to an empty string or 0, respectively. Without a ``key_type``,
    keys are cast only if they are strings and ``miss`` is a number, or vice versa.
    """
    located = locator.assign(with_position(rows, lng, lat, "_"), "_found", "_")
    has_string_keys = isinstance(located.schema["_found"].dataType, StringType)
    if (
        key_type is None
        and miss is not None
        and isinstance(miss, str) != has_string_keys
    ):
        key_type = "int" if has_string_keys else "string"
    return located.withColumn(out, key_or_default(col("_found"), key_type, miss)).drop(
        "_x", "_y", "_found"
    )


def locate_stream(
    stream: DataFrame,
    locator: Locator,
    lng: str,
    lat: str,
    out: str,
    write_batch: Callable[[DataFrame, int], None],
    *,
    miss: int | str | None = None,
    key_type: KeyType | None = None,
) -> DataStreamWriter:
    """Return a writer that passes each located micro-batch and its ID to ``write_batch``. Supports any catalog size."""
    return stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(
            locate(batch_df, locator, lng, lat, out, miss, key_type), batch_id
        )
    )


def assign_containing(
    rows: DataFrame,
    rings: DataFrame,
    key: str,
    lng: str,
    lat: str,
    *,
    out: str | None = None,
    miss: int | str | None = None,
    key_type: KeyType | None = None,
    require_circle: bool = False,
) -> DataFrame:
    """Assign each row the lowest ``key`` whose ring contains its position.

    With ``require_circle``, the ring's bounding circle must also contain the position. This reproduces systems
    that prefilter by circle in 32-bit floats and therefore miss positions very near the corners of a box.
    """
    areas = rings.select(column(key), "ring")
    index = AreaIndex(with_bounding_circle(areas) if require_circle else areas, key)
    return locate(rows, index, lng, lat, out or key, miss, key_type)


def assign_nearest(
    rows: DataFrame,
    rings: DataFrame,
    key: str,
    lng: str,
    lat: str,
    *,
    out: str | None = None,
    miss: int | str | None = None,
    key_type: KeyType | None = None,
) -> DataFrame:
    """Assign each row the lowest ``key`` whose bounding circle contains it, falling back to the nearest centre."""
    return locate(
        rows,
        CircleLocator(bounding_circles(rings), key),
        lng,
        lat,
        out or key,
        miss,
        key_type,
    )
