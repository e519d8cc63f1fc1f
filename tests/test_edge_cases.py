"""Edge cases of rates and currencies on rows the test builds (made-up data)."""

from studypay.plans.costs import country_rates, typed_costs
from studypay.plans.warehouse import dim_currency, normalize_salaries, with_usd_salaries
from studypay.schemas import COST_COLUMNS

COST_SCHEMA = "line_no bigint, " + ", ".join(f"{c} string" for c in COST_COLUMNS)
POSTING_SCHEMA = (
    "src_ord bigint, job_id string, country_name string, city_name string, title string, company string, "
    "salary_min double, salary_max double, salary_currency string, latitude double, longitude double, "
    "contract_time string, category string, created_at string, url string"
)


def cost(line, country, rate):
    return (line, country, "C", "U", "P", "Master", "2", "1", "50", "1", "1", "1", rate)


def posting(src, country, lo, hi, currency):
    return (src, str(src), country, "C", "T", "Co", lo, hi, currency, None, None, None, None, None, None)


def test_first_rate_missing_means_one(spark):
    costs = spark.createDataFrame(
        [cost(1, "A", None), cost(2, "A", "2.0"), cost(3, "B", "abc"), cost(4, "C", "0"), cost(5, "D", "NaN")],
        COST_SCHEMA,
    )
    posts = spark.createDataFrame(
        [posting(1, "A", 100.0, 300.0, "AAA"), posting(2, "B", 100.0, None, None), posting(3, "C", 100.0, 200.0, "CCC"),
         posting(4, "D", 0.9, 100.0, "DDD"), posting(5, "Z", 50.0, 70.0, "ZZZ")],
        POSTING_SCHEMA,
    )
    got = {r["src_ord"]: tuple(r)[2:] for r in normalize_salaries(posts, costs).collect()}
    assert got == {
        1: (1.0, 100, 300, 200),
        2: (1.0, 100, 0, 100),
        3: (0.0, 0, 0, 0),
        4: (1.0, 0, 100, 100),
        5: (1.0, 50, 70, 60),
    }


def test_shared_rate_is_one_currency_labelled_by_first_posting(spark):
    costs = spark.createDataFrame([cost(1, "A", "0.5"), cost(2, "B", "0.50"), cost(3, "C", None)], COST_SCHEMA)
    posts = spark.createDataFrame(
        [posting(7, "B", 1.0, 1.0, "BBB"), posting(9, "A", 1.0, 1.0, "AAA"), posting(3, "Z", 1.0, 1.0, None)],
        POSTING_SCHEMA,
    )
    salaried = with_usd_salaries(posts, country_rates(costs))
    got = sorted(tuple(r) for r in dim_currency(typed_costs(costs), salaried).collect())
    # 0.5 and 0.50 are one rate, labelled by the lowest src_ord converted at it;
    # the null rate is USD, and the 1.0 fallback of country Z has no cost row.
    assert got == [(1, 0.5, "BBB"), (2, None, "USD")]
