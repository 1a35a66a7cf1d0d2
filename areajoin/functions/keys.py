"""Type conversions for area keys."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

type KeyType = Literal["int", "string"]

# Default value per key type for rows that match no area.
_UNMATCHED_DEFAULTS = {"int": 0, "string": ""}


def integer_key(key: Column) -> Column:
    """Cast a key of ASCII digits with an optional sign to a 32-bit integer. Return 0 on other input or overflow."""
    text = key.cast("string")
    return coalesce(when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("int")), lit(0))


def key_or_default(
    key: Column, key_type: KeyType | None, default: int | str | None = None
) -> Column:
    """Cast the key to ``key_type``, if set. Fill nulls with ``default``, or else the type's default (0 or ``""``)."""
    if key_type is None:
        return coalesce(key, lit(default))
    if key_type not in _UNMATCHED_DEFAULTS:
        raise ValueError(
            f"key_type must be one of {', '.join(_UNMATCHED_DEFAULTS)}, not {key_type!r}"
        )
    converted = integer_key(key) if key_type == "int" else key.cast("string")
    return when(
        key.isNull(),
        lit(_UNMATCHED_DEFAULTS[key_type] if default is None else default).cast(
            key_type
        ),
    ).otherwise(converted)
