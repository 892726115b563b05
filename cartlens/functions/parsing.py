"""Parsing raw text columns into typed values.

Raw times are text ``YYYY-MM-DD HH:MM:SS`` without a zone.  Anything else,
including impossible calendar dates or clock times, becomes NULL rather than
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
PLAIN_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a well-formed time text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_order_times(df: DataFrame) -> DataFrame:
    """Replace the five order time texts by parsed ``timestamp_ntz`` columns."""
    return df.withColumns({name: parse_time(name) for name in ORDER_TIME_COLUMNS if name in df.columns})


def coerce_count(c: str | Column) -> Column:
    """Integer from a count written as text: '40', '40.0', '  40'; junk to NULL.

    The text is read as a decimal number and rounded half to even.
    """
    c = _col(c)
    number = F.trim(c).try_cast("decimal(38,10)")
    return F.when(c.rlike(PLAIN_NUMBER), F.bround(number, 0).try_cast("int"))


def is_missing_text(c: str | Column) -> Column:
    """NULL or empty text, as a CSV reader sees a missing field."""
    c = _col(c)
    return c.isNull() | (c.cast("string") == F.lit(""))
