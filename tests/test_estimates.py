"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from pathlib import Path

from tenderlake.plans import common_sql as sql
from tenderlake.plans import estimates
from tenderlake.sources.schemas import NUMBER_FILTER, TENDERS
from tests.support.tables import assert_same_rows


def test_approx_distinct_customers_within_error_bound(spark, dataset):
    exact_rows = dataset.sql(
        f"""SELECT coalesce(month_label, 'all') AS month, coalesce(law, 'all') AS law,
            count(*) AS tenders, count(DISTINCT customer) AS customers
        FROM (SELECT {sql.MONTH} AS month_label, coalesce(law, 'unknown') AS law,
                {sql.name_key("customer_name")} AS customer
            FROM tenders LEFT JOIN federal_laws USING (law_id)) t
        WHERE t.customer <> '' GROUP BY CUBE (month_label, t.law)"""
    )
    approx_rows = estimates.approx_distinct_customers(spark, dataset.path).collect()
    by_group = {(row.placement_month, row.law): row for row in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    for row in exact_rows:
        _, _, tender_count, estimate = by_group[row["month"], row["law"]]
        assert tender_count == row["tenders"]
        assert abs(estimate - row["customers"]) <= max(2, 0.05 * row["customers"])


def test_approx_price_quantiles_within_rank_error_bound(spark, dataset):
    exact_rows = dataset.sql(
        f"""SELECT coalesce(left({sql.FIRST_CODE}, 5), 'unknown') AS class,
            year(placement_date) AS year, list(price ORDER BY price) AS prices
        FROM tenders WHERE price > 0 AND placement_date IS NOT NULL GROUP BY ALL"""
    )
    prices_by_group = {(row["class"], row["year"]): row["prices"] for row in exact_rows}
    approx_rows = estimates.approx_price_quantiles(spark, dataset.path).collect()
    assert len(approx_rows) == len(prices_by_group)
    for row in approx_rows:
        prices, count = (
            prices_by_group[row.product_class, row.placement_year],
            row.tender_count,
        )
        assert (count, row.min_price, row.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for quantile, price in (
            (0.1, row.p10),
            (0.5, row.p50),
            (0.9, row.p90),
            (0.99, row.p99),
        ):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_approx_frequent_words_match_exact_counts(spark, dataset):
    exact_rows = dataset.sql(
        f"""SELECT placement_quarter, word, quarter_tenders, count(*) AS count_estimate
        FROM (SELECT {sql.QUARTER} AS placement_quarter,
                count(*) OVER (PARTITION BY placement_quarter) AS quarter_tenders,
                unnest(list_distinct({sql.words("tender_name")})) AS word
            FROM tenders WHERE placement_date IS NOT NULL)
        WHERE length(word) >= 4 GROUP BY ALL HAVING count(*) * 50 >= quarter_tenders"""
    )
    assert_same_rows(estimates.approx_frequent_words(spark, dataset.path), exact_rows)


def test_prefilter_has_no_false_negatives_and_bounded_size(spark, dataset, tmp_path):
    stored_numbers = {row["reg_number"] for row in dataset.rows(TENDERS)}
    actual_df = estimates.known_number_prefilter(spark, dataset.path, tmp_path)
    exact_query = f"""SELECT {sql.number()} AS reg_number, count(DISTINCT record_id) AS record_count
        FROM raw_tenders WHERE {sql.number()} IS NOT NULL GROUP BY ALL"""
    assert_same_rows(actual_df.drop("maybe_stored"), dataset.sql(exact_query))

    membership_flags = {row.reg_number: row.maybe_stored for row in actual_df.collect()}
    new_number_flags = [
        flag
        for number, flag in membership_flags.items()
        if number not in stored_numbers
    ]
    assert all(membership_flags.get(number, True) for number in stored_numbers)
    assert sum(new_number_flags) <= max(5, 0.02 * len(new_number_flags))
    size_bytes = sum(
        file.stat().st_size
        for file in Path(tmp_path, NUMBER_FILTER.name).rglob("*.parquet")
    )
    assert size_bytes <= 4 * len(stored_numbers) + 64 * 1024
