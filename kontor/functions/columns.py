"""Column builders shared by the lake and basic flows."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor import schemas

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_left_closed(c: ColumnOrName, edges: Sequence[float] = schemas.LAKE_AMOUNT_EDGES,
                     labels: Sequence[str] = schemas.AMOUNT_LABELS) -> Column:
    """Label by ``value < edge`` tests in order; anything else, NULL included, gets the last label.

    With the default edges this is the lake flow's amount band: below 50 klein, below 200 mittel,
    below 1000 groß, otherwise enterprise.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    c = _col(c)
    expr = F.when(c < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_right_closed(c: ColumnOrName, edges: Sequence[float] = (0.0, 50.0, 200.0, 1000.0),
                      labels: Sequence[str] = schemas.AMOUNT_LABELS) -> Column:
    """Label intervals ``(edges[i], edges[i+1]]``; the last label covers everything above the last edge.

    Values at or below the first edge, NaN and NULL get NULL. With the defaults this is the basic
    flow's band: (0,50] klein, (50,200] mittel, (200,1000] groß, above 1000 enterprise.
    """
    if len(labels) != len(edges):
        raise ValueError("need one label per edge")
    c = _col(c)
    ok = c.isNotNull() & ~F.isnan(c)
    expr = None
    for i, label in enumerate(labels):
        cond = ok & (c > F.lit(edges[i]))
        if i + 1 < len(edges):
            cond = cond & (c <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def customer_tier(days: ColumnOrName, edges: Sequence[int] = schemas.TIER_EDGES,
                  labels: Sequence[str] = schemas.TIER_LABELS) -> Column:
    """Tenure tier from days since registration; NULL days fall into the last tier."""
    return band_left_closed(days, edges, labels)


def normalize_text(c: ColumnOrName) -> Column:
    """Lower-case and strip leading and trailing spaces (tabs and other whitespace stay)."""
    return F.lower(F.trim(_col(c)))


def email_domain(c: ColumnOrName) -> Column:
    """Text after the first ``@``, case kept; '' when there is none or nothing follows; NULL for NULL."""
    c = _col(c)
    return F.regexp_extract(c, r"@(.+)$", 1)


def to_day(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def days_since(c: ColumnOrName, as_of: str | _dt.date) -> Column:
    """Whole days from the calendar date of ``c`` to ``as_of``; negative for later dates."""
    return F.datediff(F.lit(as_of).cast("date"), F.to_date(_col(c)))


def calendar_parts(c: ColumnOrName, prefix: str = "order_") -> dict[str, Column]:
    """Calendar year, month, day of month and ISO week of a timestamp, keyed by output name."""
    c = _col(c)
    return {
        f"{prefix}year": F.year(c),
        f"{prefix}month": F.month(c),
        f"{prefix}day": F.dayofmonth(c),
        f"{prefix}week": F.weekofyear(c),
    }


# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent. Anything else (NaN, infinity, type suffixes, decimal commas) is rejected.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A date, optionally followed by a space or 'T' and a time of day.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def coerce_numeric(c: ColumnOrName) -> Column:
    """Parse text as a double; anything that is not a plain decimal number becomes NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def coerce_timestamp(c: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional time to TIMESTAMP_NTZ; invalid dates become NULL.

    The timestamp is built from its digit fields with ``try_make_timestamp_ntz``, which never
    consults the session time zone, so a wall-clock time inside a daylight-saving gap stays as
    written; impossible dates such as 2024-02-30 give NULL.
    """
    t = _col(c).cast("string")
    has_time = F.length(t) > 10

    def part(start: int, size: int) -> Column:
        return F.substring(t, start, size).try_cast("int")

    return F.when(t.rlike(TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2),
        F.when(has_time, part(12, 2)).otherwise(F.lit(0)),
        F.when(has_time, part(15, 2)).otherwise(F.lit(0)),
        F.when(has_time, part(18, 2)).otherwise(F.lit(0)).cast("decimal(8,6)")))


def normalize_column_name(name: str) -> str:
    """Strip, lower-case and replace each space with an underscore."""
    return name.strip().lower().replace(" ", "_")


def audit_columns(df: DataFrame, run_date: str | None, loaded_at: _dt.datetime | None) -> DataFrame:
    """Append ``etl_run_date`` (when given) and ``etl_loaded_at`` (one value for all rows)."""
    loaded = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    cols = {}
    if run_date is not None:
        cols["etl_run_date"] = F.lit(str(run_date))
    cols["etl_loaded_at"] = loaded
    return df.withColumns(cols)


def exact_sum(column: str) -> Column:
    """Sum of a money column computed in decimal and returned as a double.

    Double sums depend on the order rows are added in, which differs between partitionings; equal
    revenues could then compare unequal and change ranks. Amounts are cents, which
    ``DECIMAL(38,6)`` holds exactly. Amounts from 1e15 on, where doubles hold no cents, are added as
    doubles, so no amount is out of range. NaN is left out.
    """
    amount = F.col(column)
    large = (F.abs(amount) >= 1e15) & ~F.isnan(amount)
    exact = F.sum(F.when(F.abs(amount) < 1e15, amount).cast("decimal(38,6)")).cast("double")
    rest = F.sum(F.when(large, amount))
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)
