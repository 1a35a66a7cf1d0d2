"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone, which shifts
times that fall in a daylight-saving gap. These expressions use wall-clock time regardless of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, make_dt_interval, trunc

from areajoin.functions.grid import floor_div


def hour_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(timestamp.cast("date"), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def epoch_microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        seconds_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp) * 10**6
    ).cast("bigint")


def time_slot(timestamp: Column, width: timedelta) -> Column:
    """Return the time bucket index of a timestamp or date. ``width`` is truncated to whole seconds."""
    seconds = (
        timestamp.cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    ).cast("bigint")
    return floor_div(seconds, int(width.total_seconds()))
