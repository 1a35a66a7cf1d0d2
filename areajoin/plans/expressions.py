"""Helpers to cache large column expressions and avoid evaluating them repeatedly."""

import functools
from collections.abc import Callable, Hashable

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quote_identifier(name))


def columns_with_result(rows: DataFrame, result_col: str, name: str) -> list[Column]:
    """Return the columns of ``rows`` with ``result_col`` aliased as ``name``.

    The result replaces an existing column called ``name`` in place, or is appended if there is none.
    """
    columns = {col_name: column(col_name) for col_name in rows.columns}
    return list((columns | {name: column(result_col).alias(name)}).values())


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder per Spark context.

    Each node of a ``Column`` costs several JVM calls, so an exact geometric predicate takes longer to build
    than to run on a small batch. Expressions hold no data and can be reused across query plans.
    """

    @functools.lru_cache(maxsize=256)
    def build_cached(context: SparkContext, *args: Hashable) -> T:
        return build(*args)

    @functools.wraps(build)
    def wrapper(*args: Hashable) -> T:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not re-evaluate their expressions.

    Catalyst pushes a filter through a projection by inlining the projected expression. It cannot do this with
    generator output, while filters on other columns are still pushed down to the scan.
    """
    computed = rows.withColumns(
        {f"_value_{name}": expr for name, expr in columns.items()}
    )
    struct_fields = ", ".join(f"`_value_{name}` AS `_once_{name}`" for name in columns)
    output_names = dict.fromkeys([*rows.columns, *columns])
    select_exprs = [
        f"`_once_{name}` AS `{name}`" if name in columns else quote_identifier(name)
        for name in output_names
    ]
    return computed.selectExpr(
        "*", f"inline(array(struct({struct_fields})))"
    ).selectExpr(*select_exprs)
