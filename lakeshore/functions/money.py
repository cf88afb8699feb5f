"""Cleaning of spend amounts and month dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number, as left once currency signs and separators are gone.
_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Month formats of the spend files: 'March 2021', else 'Mar-21' (years 2000-2099).
LONG_MONTH_FORMAT = "MMMM yyyy"
SHORT_MONTH_FORMAT = "MMM-yy"


def clean_currency(text: Column, dtype: str = "float") -> Column:
    """Strip every '£' and ',' and read a signed decimal number; anything else is null."""
    bare = F.regexp_replace(text, "[£,]", "")
    return F.when(bare.rlike(_DECIMAL_RE), bare.try_cast(dtype))


def parse_month(text: Column, fmt: str) -> Column:
    """The first day of the month written in ``fmt``, or null."""
    return F.try_to_date(text, fmt)
