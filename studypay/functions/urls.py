"""Search request addresses and landing file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_uri_component(c: Column | str) -> Column:
    """Percent-encode text the way browsers encode a URI component.

    Works on UTF-8 bytes: letters, digits and ``- _ . ! ~ * ' ( )`` stay and
    every other byte becomes ``%XX`` in upper-case hex, so a space is ``%20``.
    Spark's ``url_encode`` is form encoding (space as ``+``, and ``~ ! ' ( )``
    escaped), so its output is adjusted; a literal ``+`` is already ``%2B``
    there, which makes the ``+`` replacement safe.
    """
    out = F.url_encode(_col(c))
    for encoded, plain in (("+", "%20"), ("%7E", "~"), ("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")")):
        out = F.replace(out, F.lit(encoded), F.lit(plain))
    return out


def search_url(
    base: str,
    country_code: Column | str,
    city: Column | str,
    page: Column | int = 1,
    what: str = "data",
    page_size: int = 50,
) -> Column:
    """``<base>/<code>/search/<page>?results_per_page=..&where=<city>&what=..``.

    Code and city are trimmed and the city is percent-encoded. Credentials are
    added by the transport at request time and never enter a column.
    """
    page_col = F.lit(page) if isinstance(page, int) else page
    return F.concat(
        F.lit(base.rstrip("/") + "/"),
        F.trim(_col(country_code)),
        F.lit("/search/"),
        page_col.cast("string"),
        F.lit(f"?results_per_page={page_size}&where="),
        encode_uri_component(F.trim(_col(city))),
        F.lit(f"&what={what}"),
    )


def raw_file_name(country_code: Column | str, city: Column | str) -> Column:
    """``<code>_<city>_raw.json``, neither trimmed nor encoded."""
    return F.concat(_col(country_code), F.lit("_"), _col(city), F.lit("_raw.json"))
