"""Column profile of the cost rows against a brute-force pandas version."""

import re


from studypay.plans.quality import cost_rows_profile
from studypay.schemas import COST_COLUMNS, NUMERIC_COLUMNS
from studypay.sources.tables import Tables

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
TOKENS = {"NA", "NaN", "n/a"}


def test_profile_matches_brute_force(spark, odd_dir):
    rows = Tables(spark, odd_dir).cost_rows
    got = {r["column"]: r for r in cost_rows_profile(rows).collect()}
    pdf = rows.toPandas()
    for c in COST_COLUMNS:
        v = pdf[c]
        present = v[v.notna()]
        trimmed = present.str.strip(" ")
        bad = sum(1 for t in trimmed if t != "" and t not in TOKENS and not DECIMAL.fullmatch(t))
        r = got[c]
        assert r["n_rows"] == len(pdf)
        assert r["n_null"] == int(v.isna().sum())
        assert r["n_empty"] == int((present == "").sum())
        assert r["n_na"] == int(trimmed.isin(TOKENS).sum())
        assert r["n_bad_number"] == (bad if c in NUMERIC_COLUMNS else None)
        assert r["n_distinct"] == present.nunique()
        assert r["max_length"] == (int(present.str.len().max()) if len(present) else None)
