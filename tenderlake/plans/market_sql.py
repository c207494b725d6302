"""DuckDB SQL equivalents of the reports in `market`."""

from tenderlake.plans.common_sql import (
    FIRST_CODE,
    IS_IT,
    MONTH,
    DEDUPLICATED_TENDERS,
    QUARTER,
    TODAY,
    name_key,
    strip,
)

_TOTAL_PRICE = "coalesce(sum(price), 0)::DECIMAL(30, 2)"

OPEN_TENDERS_PER_DAY = f"""
WITH dated AS (SELECT *, {IS_IT} AS is_it FROM tenders WHERE placement_date <= end_date), days AS (
    SELECT unnest(generate_series(min(placement_date), {TODAY}, INTERVAL 1 DAY))::DATE
        AS calendar_day
    FROM dated
)
SELECT calendar_day, count(tender_id) AS open_count, count(*) FILTER (is_it) AS it_open_count,
    {_TOTAL_PRICE} AS open_value, count(*) FILTER (placement_date = calendar_day) AS placed_count,
    count(*) FILTER (end_date = calendar_day) AS closing_count
FROM days LEFT JOIN dated ON calendar_day BETWEEN placement_date AND end_date GROUP BY ALL
"""

MARKET_ROLLUP = f"""
WITH labelled AS (
    SELECT t.*, {MONTH} AS month_label, coalesce(law, 'unknown') AS law_label,
        coalesce(method_family, 'unknown') AS family_label
    FROM {DEDUPLICATED_TENDERS} t
    LEFT JOIN federal_laws USING (law_id) LEFT JOIN purchase_methods USING (method_id)
)
SELECT coalesce(month_label, 'all') AS placement_month, coalesce(law_label, 'all') AS law,
    coalesce(family_label, 'all') AS method_family, count(*) AS tender_count,
    count(*) FILTER (stage_id = 2) AS completed_count,
    count(*) FILTER (stage_id = 3) AS cancelled_count, {_TOTAL_PRICE} AS total_price,
    avg(security_pct)::DOUBLE AS avg_security_pct,
    avg(deadline_days) FILTER (deadline_days >= 0) AS avg_deadline_days
FROM labelled GROUP BY ROLLUP (month_label, law_label, family_label)
"""

CUSTOMER_PROFILES = f"""
WITH keyed AS (
    SELECT *, {name_key("customer_name")} AS customer_key, {IS_IT} AS is_it,
        lower({strip("platform_name")}) AS platform
    FROM {DEDUPLICATED_TENDERS}
), favourites AS (
    SELECT customer_key, platform AS main_platform FROM keyed WHERE platform <> ''
    GROUP BY customer_key, platform
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY count(*) DESC, platform) = 1
)
SELECT customer_key, count(*) AS tender_count, {_TOTAL_PRICE} AS total_price,
    count(*) FILTER (is_it) AS it_count,
    coalesce(sum(price) FILTER (is_it), 0)::DECIMAL(30, 2) AS it_price,
    min(placement_date) AS first_placed, max(placement_date) AS last_placed,
    avg(stage_id - 2) FILTER (stage_id IN (2, 3)) AS cancel_rate, main_platform
FROM keyed LEFT JOIN favourites USING (customer_key) WHERE customer_key <> '' GROUP BY ALL
"""

PLATFORM_SHARES = rf"""
WITH totals AS (
    SELECT {QUARTER} AS placement_quarter,
        coalesce(nullif(split_part(regexp_replace(
            lower({strip("platform_url")}), '^(https?://)?(www\.)?', ''), '/', 1), ''), 'unknown')
            AS platform_host,
        count(*) AS tender_count, {_TOTAL_PRICE} AS total_price
    FROM {DEDUPLICATED_TENDERS} WHERE placement_date IS NOT NULL GROUP BY ALL
)
SELECT *, total_price::DOUBLE / nullif(sum(total_price) OVER own, 0)::DOUBLE AS value_share,
    rank() OVER (own ORDER BY total_price DESC)::INT AS value_rank
FROM totals WINDOW own AS (PARTITION BY placement_quarter)
"""

IT_DEMAND_BY_WEEK = f"""
WITH demand AS (
    SELECT DISTINCT tender_id, price, left(code, 5) AS it_class,
        date_trunc('week', placement_date)::DATE AS week_start
    FROM (SELECT *, unnest(okpd2_codes) AS code FROM {DEDUPLICATED_TENDERS})
    WHERE code LIKE '62.0%' AND placement_date IS NOT NULL
), grid AS (
    SELECT it_class, unnest((
        SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM demand
    ))::DATE AS week_start
    FROM (SELECT DISTINCT it_class FROM demand)
), weekly AS (
    SELECT it_class, week_start, count(tender_id) AS tender_count, {_TOTAL_PRICE} AS total_price
    FROM grid LEFT JOIN demand USING (it_class, week_start) GROUP BY ALL
)
SELECT *, avg(tender_count) OVER (own ROWS 3 PRECEDING) AS avg_4_weeks,
    lag(tender_count, 52) OVER own AS count_year_before
FROM weekly WINDOW own AS (PARTITION BY it_class ORDER BY week_start)
"""

PRICE_OUTLIERS = f"""
WITH priced AS (
    SELECT tender_id, left({FIRST_CODE}, 5) AS product_class, price FROM tenders
    WHERE price > 0 AND product_class IS NOT NULL
), measured AS (
    SELECT *, count(*) OVER own AS class_size, median(price::DECIMAL(24, 3)) OVER own AS middle
    FROM priced WINDOW own AS (PARTITION BY product_class)
)
SELECT * EXCLUDE (middle), middle::DOUBLE AS median_price,
    price::DOUBLE / median_price AS price_ratio
FROM measured WHERE class_size >= 20 AND (price > 20 * middle OR 20 * price < middle)
"""

RETENDER_CHAINS = f"""
WITH purchases AS (
    SELECT *, {name_key("customer_name")} AS buyer, {name_key("tender_name")} AS subject
    FROM {DEDUPLICATED_TENDERS} WHERE buyer <> '' AND subject <> '' AND placement_date IS NOT NULL
), marked AS (
    SELECT *, if(lag(stage_id) OVER own = 3
        AND placement_date - lag(placement_date) OVER own BETWEEN 1 AND 120, 0, 1) AS starts
    FROM purchases WINDOW own AS (PARTITION BY buyer, subject ORDER BY placement_date, tender_id)
), chained AS (
    SELECT *, sum(starts) OVER (PARTITION BY buyer, subject ORDER BY placement_date, tender_id)
        AS chain_no
    FROM marked
)
SELECT tender_id, first(tender_id) OVER so_far AS first_tender_id,
    row_number() OVER so_far::INT AS attempt_no,
    count(*) OVER (PARTITION BY buyer, subject, chain_no)::INT AS chain_length,
    (placement_date - first(placement_date) OVER so_far)::INT AS days_since_first,
    price::DOUBLE / nullif(first(price) OVER so_far, 0)::DOUBLE AS price_ratio
FROM chained WINDOW so_far AS (PARTITION BY buyer, subject, chain_no ORDER BY placement_date)
QUALIFY chain_length > 1
"""
