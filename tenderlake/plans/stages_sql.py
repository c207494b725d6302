"""DuckDB SQL equivalents of the `stages` jobs that do not parse HTML."""

from tenderlake.plans.common_sql import (
    AS_OF,
    TODAY,
    parse_dotted_date,
    normalize_stage_alias,
    hours,
    number,
    strip,
)

USABLE_OBSERVATIONS = f"""(
    SELECT DISTINCT observation_id, fetched_at, {number()} AS reg_number, {strip("law")} AS law,
        {parse_dotted_date("date_placed")} AS placed, stage_id
    FROM stage_observations o JOIN purchase_stages s ON s.stage = {normalize_stage_alias(strip("o.stage"))}
    WHERE {number()} IS NOT NULL)"""

REFRESH_CANDIDATES = f"""
SELECT tender_id, reg_number, law_id, law, stage_id, placement_date,
    strftime(placement_date, '%d.%m.%Y') AS placed_from_text
FROM tenders JOIN federal_laws USING (law_id) WHERE stage_id IN (1, 5) AND end_date <= {TODAY}
"""

REFRESH_STAGES = f"""
WITH winners AS (
    SELECT tender_id, observation_id, o.fetched_at AS seen_at,
        if(o.stage_id IN (1, 5) AND placed <= DATE '2024-01-31', 3, o.stage_id) AS seen_stage_id
    FROM ({REFRESH_CANDIDATES}) c JOIN tenders USING (tender_id) JOIN {USABLE_OBSERVATIONS} o
        ON o.reg_number = c.reg_number AND o.law = c.law AND placed >= c.placement_date
    WHERE stage_observed_at IS NULL OR stage_observed_at < seen_at
    QUALIFY rank() OVER (PARTITION BY tender_id ORDER BY seen_at DESC, observation_id DESC) = 1
)
SELECT tender_id, t.stage_id AS old_stage_id, coalesce(seen_stage_id, t.stage_id) AS stage_id,
    coalesce(seen_at, t.stage_observed_at) AS stage_observed_at, observation_id
FROM tenders t LEFT JOIN winners USING (tender_id)
"""

EXPIRE_STALE_TENDERS = """
SELECT tender_id, t.stage_id AS old_stage_id,
    if(placement_date <= DATE '2024-01-31' AND t.stage_id IN (1, 5), 3, t.stage_id) AS stage_id,
    if(placement_date <= DATE '2024-01-31' AND t.stage_id IS NOT NULL, 3, t.stage_id)
        AS legacy_stage_id
FROM tenders t
"""

LATEST_STAGE_OBSERVATION = f"""
SELECT reg_number, stage_id, observation_id, min(fetched_at) OVER own AS first_seen_at,
    fetched_at AS last_seen_at, count(*) OVER own AS observation_count
FROM {USABLE_OBSERVATIONS} WINDOW own AS (PARTITION BY reg_number)
QUALIFY row_number() OVER (own ORDER BY fetched_at DESC, observation_id DESC) = 1
"""

STAGE_HISTORY = f"""
WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY reg_number ORDER BY fetched_at, observation_id) AS place,
        rank() OVER (PARTITION BY reg_number, stage_id ORDER BY fetched_at, observation_id) AS turn
    FROM {USABLE_OBSERVATIONS}
), runs AS (
    SELECT reg_number, stage_id, min(place) AS first_place, min(fetched_at) AS valid_from,
        count(*) AS observation_count
    FROM placed GROUP BY reg_number, stage_id, place - turn
)
SELECT reg_number, row_number() OVER own::INT AS period_no, stage_id, valid_from,
    lead(valid_from) OVER own AS valid_to, observation_count
FROM runs WINDOW own AS (PARTITION BY reg_number ORDER BY first_place)
"""

STAGE_TRANSITIONS = f"""
WITH moves AS (
    SELECT reg_number, stage_id AS from_stage_id, {hours("valid_from", "valid_to")} AS stay,
        lead(stage_id) OVER (PARTITION BY reg_number ORDER BY period_no) AS to_stage_id
    FROM ({STAGE_HISTORY})
)
SELECT from_stage_id, to_stage_id, count(*) AS move_count,
    count(DISTINCT reg_number) AS tender_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_stage_id) AS move_share,
    quantile_cont(stay, 0.5) AS median_hours, quantile_cont(stay, 0.9) AS p90_hours
FROM moves WHERE to_stage_id IS NOT NULL GROUP BY from_stage_id, to_stage_id
"""

STAGE_AT_BID_CLOSE = f"""
WITH seen AS (
    SELECT tender_id, end_date + 1 AS cut, o.stage_id, fetched_at,
        [epoch_us(fetched_at), observation_id] AS place,
        epoch_us(fetched_at) < epoch_us(cut) AS early, NOT early AND o.stage_id IN (2, 3) AS closed
    FROM (SELECT tender_id, reg_number, end_date FROM tenders)
    JOIN {USABLE_OBSERVATIONS} o USING (reg_number) WHERE end_date IS NOT NULL
)
SELECT tender_id, arg_max(stage_id, place) FILTER (early) AS known_stage_id,
    max(fetched_at) FILTER (early) AS known_at,
    arg_min(stage_id, place) FILTER (closed) AS outcome_stage_id,
    min(fetched_at) FILTER (closed) AS outcome_at, {hours("cut", "outcome_at")} AS hours_to_outcome
FROM seen GROUP BY tender_id, cut
"""

REFRESH_LAG = f"""
WITH due AS ({REFRESH_CANDIDATES}), polls AS (
    SELECT DISTINCT tender_id, o.fetched_at FROM tenders t SEMI JOIN due USING (tender_id)
    JOIN stage_observations o ON {number("o.reg_number")} = t.reg_number
    WHERE epoch_us(o.fetched_at) >= epoch_us(end_date) AND o.fetched_at <= {AS_OF}
), points AS (
    SELECT tender_id, fetched_at, epoch_us(fetched_at) AS micros FROM polls
    UNION ALL
    SELECT tender_id, NULL, epoch_us(end_date) FROM tenders SEMI JOIN due USING (tender_id)
), gaps AS (
    SELECT *, lead(micros, 1, epoch_us({AS_OF})) OVER (PARTITION BY tender_id ORDER BY micros)
        - micros AS gap
    FROM points
)
SELECT tender_id, count(fetched_at) AS poll_count, max(fetched_at) AS last_poll_at,
    max(gap) / 3600e6 AS longest_gap_hours, (epoch_us({AS_OF}) - max(micros)) / 3600e6 AS lag_hours,
    lag_hours > 12 AS overdue
FROM gaps GROUP BY tender_id
"""
