"""Generic relational operators: projection, tagging, filters, lookups, counts, union.

They take column names and values as arguments, so they work on any table.
All are plain DataFrame transformations; Catalyst pushes their filters and
projections down to the scan and picks the join strategy from table sizes
(broadcast for small lookup tables, a shuffle join beyond the threshold).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_rename(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Pick, rename and order columns: (source, target) pairs, values unchanged."""
    return df.select(*[F.col(src).alias(dst) for src, dst in columns])


def tag_and_pad(df: DataFrame, tag_column: str, tag: str,
                pads: Mapping[str, T.DataType | str] | None = None) -> DataFrame:
    """Add a constant tag column and typed NULL columns for fields the rows lack."""
    new = {tag_column: F.lit(tag)}
    for name, dtype in (pads or {}).items():
        new[name] = F.lit(None).cast(dtype)
    return df.withColumns(new)


def append_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Keep every column and append derived ones, in the given order."""
    return df.withColumns(dict(columns))


def all_of(conditions: Iterable[Column]) -> Column:
    """Conjunction of predicates; a NULL outcome fails the row in a filter."""
    return reduce(lambda a, b: a & b, conditions)


def in_list(column: str | Column, values: Iterable) -> Column:
    """Value is one of the listed values; NULL is not."""
    c = column if isinstance(column, Column) else F.col(column)
    return c.isin(list(values))


def not_in_list(column: str | Column, values: Iterable) -> Column:
    """Value is none of the listed values; NULL fails, as SQL NOT IN does."""
    return ~in_list(column, values)


def usable_phone(phone: str | Column, blocklist: Iterable[str]) -> Column:
    """Cleaned phone is present and not a placeholder (exact, case-sensitive)."""
    c = phone if isinstance(phone, Column) else F.col(phone)
    return c.isNotNull() & ~c.isin(list(blocklist))


def _lookup(df: DataFrame, dim: DataFrame, foreign_key: str,
            columns: Mapping[str, str], key: str, how: str) -> DataFrame:
    side = dim.select(F.col(key).alias(foreign_key),
                      *[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.join(side, on=foreign_key, how=how)


def left_lookup(df: DataFrame, dim: DataFrame, foreign_key: str,
                columns: Mapping[str, str], key: str = "id") -> DataFrame:
    """Attach dimension columns by key; a NULL or unmatched key gives NULLs.

    columns maps dimension column names to the names they take in the result.
    """
    return _lookup(df, dim, foreign_key, columns, key, "left")


def inner_lookup(df: DataFrame, dim: DataFrame, foreign_key: str,
                 columns: Mapping[str, str] | None = None, key: str = "id") -> DataFrame:
    """Keep rows whose key exists in the dimension, with its columns."""
    return _lookup(df, dim, foreign_key, columns or {}, key, "inner")


def count_by_key(df: DataFrame, key: str, count_name: str = "n") -> DataFrame:
    """Rows per key value, NULL forming its own group.

    Planned as a partial aggregate before the shuffle and a final one after
    it, so a hot key costs one row per input partition, not one per row.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)
