"""Small helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def struct_of(**fields: Column) -> Column:
    """Build a struct, using the keyword argument names as field names."""
    return F.struct(*alias_columns(**fields))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(*(F.when(cond, label) for label, cond in conditions.items()))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the labels of all true conditions, separated by ``', '``."""
    return F.concat_ws(
        ", ", *(F.when(cond, label) for label, cond in conditions.items())
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def hash_prefixed_keys(keys: Sequence[str]) -> list[ColumnOrName]:
    """Prefix a composite key with its hash to speed up sort-based grouping.

    A sort compares only its first column cheaply. The high 32 bits of the hash exclude the last
    key, so rows that differ only in that key, such as the days of a time series, sort together.
    """
    if len(keys) < 2:
        return list(keys)
    high_bits = F.shiftleft(F.hash(*keys[:-1]).cast("long"), 32)
    return [high_bits.bitwiseOR(F.hash(keys[-1]).bitwiseAND(0xFFFFFFFF)), *keys]


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns while preventing the optimizer from inlining their expressions.

    Predicate pushdown moves a filter on a derived column below the projection and duplicates the
    expression for every reference, which can parse the same document many times. The output of a
    single-row generator is not inlined, and the generator adds no shuffle and preserves codegen.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, F.inline(F.array(struct_of(**columns))))


def with_optimizer_barrier(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Hide the lineage of the given columns from the optimizer without changing any rows.

    The optimizer then neither prunes those columns nor assumes the data is partitioned by them.
    """
    return evaluate_once(df, **{name: F.col(name) for name in column_names})
