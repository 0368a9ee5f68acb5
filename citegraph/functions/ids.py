"""Conversions between raw publication ids, such as ``pub.1234``, and the graph's 64-bit numeric ids."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from citegraph.functions.columns import quote_identifier

ID_PREFIX = "pub."

# The lenient format accepted for parsing, and the strict format expected in a valid extract.
NUMERIC_ID_PATTERN = r"^(?:pub\.)?([+-]?[0-9]+)\z"
WELL_FORMED_ID_PATTERN = r"^pub\.[0-9]{1,18}\z"


def try_parse_numeric_id(raw_id_col: str) -> Column:
    """Parse ``raw_id_col`` as a numeric id, returning null if it is malformed or overflows 64 bits."""
    return expr(
        f"try_cast(regexp_extract({quote_identifier(raw_id_col)}, r'{NUMERIC_ID_PATTERN}', 1) AS BIGINT)"
    )


def parse_numeric_id(raw_id_col: str, parsed_col: str | None = None) -> Column:
    """Parse ``raw_id_col`` as a numeric id, failing the job on any unparseable value.

    ``parsed_col`` names a column that already holds the result of `try_parse_numeric_id`. The final
    zero is unreachable: it makes the result non-nullable, so that the optimiser does not push down a
    null check that would raise the error on rows that are about to be filtered out.
    """
    numeric_id = (
        try_parse_numeric_id(raw_id_col)
        if parsed_col is None
        else expr(quote_identifier(parsed_col))
    )
    parse_error = expr(
        f"raise_error('publication id is not numeric: ' || coalesce({quote_identifier(raw_id_col)}, 'null'))"
    )
    return coalesce(numeric_id, parse_error, lit(0))


def format_raw_id(numeric_id_col: str) -> Column:
    """Format ``numeric_id_col`` as a canonical raw id."""
    return expr(f"'{ID_PREFIX}' || {quote_identifier(numeric_id_col)}")


def parse_canonical_id(raw_id_col: str) -> Column:
    """Parse ``raw_id_col`` as a numeric id, returning null unless it is exactly in canonical form."""
    numeric_id_sql = f"try_cast(substr({quote_identifier(raw_id_col)}, {len(ID_PREFIX) + 1}) AS BIGINT)"
    return expr(
        f"CASE WHEN '{ID_PREFIX}' || {numeric_id_sql} = {quote_identifier(raw_id_col)} THEN {numeric_id_sql} END"
    )


def pack_id(raw_id_col: str) -> tuple[Column, Column]:
    """Losslessly encode ``raw_id_col`` as a numeric id and a fallback string.

    Canonical ids have an empty fallback, which minimises shuffle size. Other ids are encoded as 0 and
    the original string prefixed with ``=``. A null id has a null fallback.
    """
    raw_id = expr(quote_identifier(raw_id_col))
    numeric_id = when(raw_id.startswith(ID_PREFIX), parse_canonical_id(raw_id_col))
    return coalesce(numeric_id, lit(0)), when(
        numeric_id.isNull(), concat(lit("="), raw_id)
    ).otherwise("")


def unpack_id(numeric_id_col: str, fallback_col: str) -> Column:
    """Reconstruct the raw id from the two columns produced by `pack_id`."""
    return when(col(fallback_col) == "", format_raw_id(numeric_id_col)).otherwise(
        expr(f"substr({quote_identifier(fallback_col)}, 2)")
    )


def is_well_formed(raw_id_col: str) -> Column:
    """Check that ``raw_id_col`` is the prefix followed by 1 to 18 digits. Returns false for null."""
    return expr(
        f"coalesce({quote_identifier(raw_id_col)} RLIKE r'{WELL_FORMED_ID_PATTERN}', false)"
    )


def normalize_id(raw_id_col: str) -> Column:
    """Trim an id, lowercase its ASCII letters and add the prefix if it is missing."""
    cleaned_sql = f"translate(trim({quote_identifier(raw_id_col)}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return expr(
        f"IF(startswith({cleaned_sql}, '{ID_PREFIX}'), '', '{ID_PREFIX}') || {cleaned_sql}"
    )
