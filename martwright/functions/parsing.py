"""Parse numbers and dates from source strings. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_DECIMAL_TYPE = "decimal(38,0)"

# Spark's cast also accepts tabs, line breaks and non-ASCII digits, so validate the format first. Exponents
# are limited to three digits because the cast expands them in full.
_MANTISSA = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_DECIMAL_PATTERN = rf"\A *[+-]?{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,3}})? *\z"
_ZERO_PATTERN = rf"\A *[+-]?(?:(?:0+(?:\.0*)?|\.0+)[eE]\+?|{_MANTISSA}[eE]-0*[1-9][0-9]{{2}})[0-9]+ *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def parse_integer(col_name: str) -> Column:
    """Parse a string column as an integer of up to 38 digits, rounding ties away from zero.

    Accepts a sign, fraction, exponent, leading zeros and surrounding spaces: '04', ' 4' and '4.0' all parse to 4.
    """
    text = F.col(col_name)
    return F.coalesce(
        F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(INTEGER_DECIMAL_TYPE)),
        F.when(text.rlike(_ZERO_PATTERN), F.lit(0).cast(INTEGER_DECIMAL_TYPE)),
    )


def parse_date(col_name: str) -> Column:
    """Parse a yyyyMMdd business date. Requires exactly eight digits forming a valid date in years 1 to 9999."""
    text = F.col(col_name)
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_DATE_PATTERN), iso_text.try_cast("date"))


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is independent of the session time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
