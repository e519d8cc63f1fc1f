"""Country lookup: search code, informal country name and local currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Currency used when a country has none.
FALLBACK_CURRENCY = "USD"


def country_currency(country_map: DataFrame) -> DataFrame:
    """Country lookup with USD where no currency is known.

    Columns: country_code, country_name, currency, has_own_currency.
    """
    return country_map.select(
        "country_code",
        "country_name",
        F.coalesce(F.col("currency"), F.lit(FALLBACK_CURRENCY)).alias("currency"),
        F.col("currency").isNotNull().alias("has_own_currency"),
    )
