"""Row cleaning: duplicates, sparse rows, required columns, positive amounts and column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.functions.columns import normalize_column_name


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in all columns (NULLs compare equal).

    Spark plans this as a partial hash aggregate on every column before the shuffle, so exact
    copies collapse map-side and only distinct rows cross the network.
    """
    return df.dropDuplicates()


def min_filled(n_columns: int, share: float = 0.6) -> int:
    """Threshold of filled values: ``share`` of the columns, rounded down."""
    return int(share * n_columns)


def drop_sparse_rows(df: DataFrame, share: float = 0.6, nan_is_missing: bool = True) -> DataFrame:
    """Keep rows with at least ``int(share * n_columns)`` filled values.

    Built from column expressions rather than ``na.drop`` so dotted or odd column names work.
    """
    k = min_filled(len(df.columns), share)
    terms = []
    for name, dtype in df.dtypes:
        missing = _q(name).isNull()
        if nan_is_missing and dtype in ("double", "float"):
            missing = missing | F.isnan(_q(name))
        terms.append(F.when(missing, 0).otherwise(1))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return df.where(total >= F.lit(k))


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with NULL in any of ``columns``; empty strings and NaN pass."""
    if not columns:
        return df
    cond = None
    for c in columns:
        term = _q(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def positive_amounts(df: DataFrame, column: str = "amount") -> DataFrame:
    """Keep rows whose amount is greater than zero; NULL and NaN are dropped."""
    c = _q(column)
    return df.where((c > F.lit(0)) & ~F.isnan(c))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip, lower-case and replace spaces in column names; two names becoming one is an error."""
    new = [normalize_column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)


def quality_gate(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Remove whole-row duplicates, then rows with NULL in a required column."""
    return require_not_null(drop_duplicates(df), required)


def clean_table(df: DataFrame, share: float = 0.6) -> DataFrame:
    """Basic-flow cleaning: whole-row duplicates, then rows with too few filled values."""
    return drop_sparse_rows(drop_duplicates(df), share)
