"""Property tests of text functions against plain Python versions, on random text."""

import re
import urllib.parse

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from studypay.functions import encode_uri_component, parse_decimal

TEXT = st.lists(st.text(min_size=0, max_size=20), min_size=1, max_size=40)
DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXT)
def test_uri_component_matches_python(spark, values):
    values = [v for v in values if "\x00" not in v]
    if not values:
        return
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(encode_uri_component("v")).collect()]
    assert got == [urllib.parse.quote(v, safe="-_.!~*'()") for v in values]


NUMBERISH = st.lists(
    st.one_of(
        st.floats(allow_nan=False, allow_infinity=False).map(repr),
        st.integers().map(str),
        st.sampled_from(["NA", "NaN", "n/a", "", " 7 ", "0,25", "1.5d", "inf", "+.5", "-3.", "1e-3"]),
        st.text(alphabet="0123456789.,eE+- ", max_size=6),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(NUMBERISH)
def test_parse_decimal_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    want = [float(v.strip(" ")) if DECIMAL.fullmatch(v.strip(" ")) else None for v in values]
    assert got == want
