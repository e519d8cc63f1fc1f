"""Column expressions. Every function returns a JVM-side ``Column``."""

from studypay.functions.parsing import (
    MISSING_TOKENS,
    bad_number,
    date_key,
    is_iso_datetime_text,
    iso_date,
    missing_token,
    null_if_empty,
    parse_decimal,
    utc_date,
    week_monday,
)
from studypay.functions.money import coerce_rate, salary_midpoint, to_usd
from studypay.functions.urls import encode_uri_component, raw_file_name, search_url

__all__ = [
    "MISSING_TOKENS",
    "bad_number",
    "coerce_rate",
    "date_key",
    "encode_uri_component",
    "is_iso_datetime_text",
    "iso_date",
    "missing_token",
    "null_if_empty",
    "parse_decimal",
    "raw_file_name",
    "salary_midpoint",
    "search_url",
    "to_usd",
    "utc_date",
    "week_monday",
]
