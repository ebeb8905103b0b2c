"""General-purpose column expression helpers."""

import json
import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)


def with_column_no_pushdown(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column, preventing the optimizer from inlining its expression into downstream filters.

    Predicate pushdown inlines a projected column's expression, so an expensive parse runs once per
    reference. Exploding a single-element array blocks pushdown without changing the row count.
    """
    return df.withColumn(col_name, expr).withColumn(
        col_name, F.expr(f"explode(array(`{col_name}`))")
    )


def with_non_foldable_constant(df: DataFrame, col_name: str, value: int) -> DataFrame:
    """Add a constant column that is not subject to constant folding.

    A literal is inlined into the generated code, forcing recompilation and JIT warm-up for every
    new value. The optimizer also folds literals out of join and window keys.
    """
    return df.withColumn(col_name, F.expr(f"explode(array({value:d}))"))


def collection_literal(collection: list | dict, data_type: str) -> Column:
    """Build a typed array or map literal, sent to the JVM as JSON to avoid a call per element."""
    return from_json(lit(json.dumps(collection)), data_type)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*col_names: str) -> Column:
    """Return true where all the given columns are non-null."""
    return all_of(isnotnull(col_name) for col_name in col_names)


def is_finite(col_name: str) -> Column:
    """Check that a value is neither NaN nor infinite, using a filter that pushes down to Parquet."""
    return col(col_name).between(-sys.float_info.max, sys.float_info.max)


def is_positive(col_name: str) -> Column:
    """Check that a value is finite and greater than zero."""
    return is_finite(col_name) & (col(col_name) > 0)


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(col_name))), lit(0))


def row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition. Nondeterministic until written."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)
