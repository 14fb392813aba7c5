"""Scalar column expressions: bands, text, dates, numbers and audit columns.

Every function returns a ``Column`` built from Spark's built-in functions, so the work stays in
whole-stage generated code and no Python runs per row.
"""

from kontor.functions.columns import (
    audit_columns,
    band_left_closed,
    band_right_closed,
    calendar_parts,
    coerce_numeric,
    coerce_timestamp,
    customer_tier,
    days_since,
    email_domain,
    normalize_text,
    normalize_column_name,
    to_day,
)

__all__ = [
    "audit_columns", "band_left_closed", "band_right_closed", "calendar_parts", "coerce_numeric",
    "coerce_timestamp", "customer_tier", "days_since", "email_domain", "normalize_text",
    "normalize_column_name", "to_day",
]
