"""Parsing and imputation of publication dates in ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` format.

Two dates are derived for each record. The *floor date* is the earliest date consistent with the
string, and determines which citations are valid. The *imputed date* distributes partial dates across
their year or month to avoid skew towards a single day, and determines the record's peer group.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_substr

from citegraph.functions.columns import quote_identifier

DEFAULT_SEED = 42

# Cap imputed days at 28 so that they are valid in every month.
IMPUTED_DAY_RANGE = 28
IMPUTED_MONTH_RANGE = 12

# Formats for calendar period labels, such as 2020-05, 2020-2 and 2020.
PERIOD_FORMATS = {"month": "yyyy-MM", "quarter": "yyyy-Q", "year": "yyyy"}

PADDED_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FULL_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def floor_date(date_col: str) -> Column:
    """Parse year, month and day by position, defaulting missing parts to 01. Invalid dates become null."""
    quoted_col = quote_identifier(date_col)
    padded_date = expr(
        f"""substr({quoted_col}, 1, 4)
            || '-' || IF(length({quoted_col}) >= 7, substr({quoted_col}, 6, 2), '01')
            || '-' || IF(length({quoted_col}) >= 10, substr({quoted_col}, 9, 2), '01')"""
    )
    return _parse_matching_date(padded_date, PADDED_DATE_PATTERN)


def count_date_parts(date_col: str) -> Column:
    """Count the hyphen-separated parts of a date string: 1 for year, 2 for month, 3 for day precision."""
    return expr(_count_date_parts_sql(date_col))


def impute_date_string(
    date_col: str, raw_id_col: str, seed: int = DEFAULT_SEED
) -> Column:
    """Append the missing month and day, derived from a hash of the seed and the record's id.

    The result is deterministic, so a record gets the same date in every run, task and batch.
    """
    hash_sql = f"CAST(conv(substr(md5('{seed:d}:' || {quote_identifier(raw_id_col)}), 1, 8), 16, 10) AS BIGINT)"
    day_sql = f"lpad(1 + {hash_sql} % {IMPUTED_DAY_RANGE}, 2, '0')"
    month_sql = (
        f"lpad(1 + {hash_sql} DIV {IMPUTED_DAY_RANGE} % {IMPUTED_MONTH_RANGE}, 2, '0')"
    )
    return expr(
        f"""{quote_identifier(date_col)} || CASE {_count_date_parts_sql(date_col)}
                WHEN 1 THEN '-' || {month_sql} || '-' || {day_sql}
                WHEN 2 THEN '-' || {day_sql}
                ELSE '' END"""
    )


def impute_date(date_col: str, raw_id_col: str, seed: int = DEFAULT_SEED) -> Column:
    """Parse `impute_date_string` as a date, returning null if it is invalid or has extra characters."""
    return _parse_matching_date(
        impute_date_string(date_col, raw_id_col, seed), FULL_DATE_PATTERN
    )


def period_label(date_col: str, period: str) -> Column:
    """Format ``date_col`` as a calendar month, quarter or year label."""
    return expr(
        f"date_format({quote_identifier(date_col)}, '{PERIOD_FORMATS[period]}')"
    )


def parse_day(value: str | datetime.date) -> datetime.date:
    """Validate and parse a job's date parameter, such as a cutoff."""
    if isinstance(value, datetime.date):
        return value
    if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"expected a day as YYYY-MM-DD, got {value!r}")
    return datetime.date.fromisoformat(value)


def _count_date_parts_sql(date_col: str) -> str:
    quoted_col = quote_identifier(date_col)
    return f"1 + octet_length({quoted_col}) - octet_length(replace({quoted_col}, '-'))"


def _parse_matching_date(date_string: Column, pattern: str) -> Column:
    # A plain cast would also accept year-only values, surrounding whitespace and timestamps.
    return regexp_substr(date_string, lit(pattern)).try_cast("date")
