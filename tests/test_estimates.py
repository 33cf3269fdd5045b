"""Tests that approximate aggregations stay within their stated error bounds."""

import pytest

from tests.support import assert_same_rows, run_sql, to_tuples
from tillhouse.plans import estimates
from tillhouse.plans.layers_sql import SILVER_SALES

SALES_WITH_MONTH_SQL = f"(SELECT *, date_trunc('month', sold_at)::DATE AS month_start FROM ({SILVER_SALES}))"


@pytest.fixture(params=["medium_lake", "odd_lake", "empty_lake"])
def lake(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_unique_customers_within_five_percent(spark, lake):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', date_trunc('{grain}', sold_at)::DATE, count(*),
                   count(DISTINCT customer_id)
            FROM shop_sales WHERE sold_at IS NOT NULL AND customer_id IS NOT NULL GROUP BY 2"""
        for grain in ("day", "month", "year")
    )
    estimated = sorted(to_tuples(estimates.approx_unique_customers(spark, lake)))
    assert estimated == [
        (*period, pytest.approx(customer_count, rel=0.05, abs=2))
        for *period, customer_count in sorted(to_tuples(run_sql(lake, exact_sql)))
    ]


def test_approx_percentiles_are_observed_values_within_rank_error(spark, lake):
    estimated = estimates.approx_ticket_percentiles(spark, lake).toArrow()
    groups_sql = f"""
        SELECT month_start, channel, list(revenue) FROM {SALES_WITH_MONTH_SQL}
        WHERE sold_at IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {
        (month, channel): amounts
        for month, channel, amounts in to_tuples(run_sql(lake, groups_sql))
    }
    assert len(estimated) == len(amounts_by_group)
    for month, channel, row_count, *percentiles in to_tuples(estimated):
        amounts = amounts_by_group[month, channel]
        assert row_count == len(amounts)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in amounts
            assert (
                sum(amount < value for amount in amounts)
                <= (quantile + 0.005) * row_count + 1
            )
            assert (
                sum(amount <= value for amount in amounts)
                >= (quantile - 0.005) * row_count - 1
            )


def test_approx_revenue_rank_is_within_one_percent_and_monotonic(spark, lake):
    estimated = estimates.approx_revenue_rank(spark, lake).toArrow()
    exact_sql = f"""
        SELECT *, (rank() OVER richest - 1) / count(*) OVER (), cume_dist() OVER richest
        FROM (SELECT customer_id, sum(revenue) AS revenue FROM {SALES_WITH_MONTH_SQL}
              WHERE customer_id IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL)
        WINDOW richest AS (ORDER BY revenue DESC)"""
    pairs = zip(
        sorted(to_tuples(estimated)),
        sorted(to_tuples(run_sql(lake, exact_sql))),
        strict=True,
    )
    for (*customer, pct_rank), (*exact_customer, lower_bound, upper_bound) in pairs:
        assert customer == exact_customer
        assert lower_bound - 0.01 <= pct_rank <= upper_bound + 0.01

    rankings = sorted(set(to_tuples(estimated.drop_columns("customer_id"))))
    for (revenue, pct_rank), (next_revenue, next_pct_rank) in zip(
        rankings, rankings[1:]
    ):
        assert revenue < next_revenue and pct_rank >= next_pct_rank


def test_approx_best_sellers_finds_all_heavy_hitters_within_count_error(spark, lake):
    violations_sql = f"""
        SELECT * FROM (
            SELECT month_start, product_id, count(*) AS sold,
                   sum(count(*)) OVER (PARTITION BY month_start) AS total
            FROM {SALES_WITH_MONTH_SQL} WHERE sold_at IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
        FULL JOIN listed USING (month_start, product_id)
        WHERE CASE WHEN approx_rows IS NULL THEN sold >= 0.005 * total
                   ELSE month_rows IS DISTINCT FROM total OR sold < 0.004 * total
                        OR abs(approx_rows - sold) > 0.001 * total END"""
    assert_same_rows(
        run_sql(
            lake, violations_sql, listed=estimates.approx_best_sellers(spark, lake)
        ),
        [],
    )
