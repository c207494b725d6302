"""DuckDB reference queries for the output of each stream after all input has been processed."""

from tenderlake.plans.common_sql import STORED_COLUMNS, utc_date
from tenderlake.plans.loading_sql import FILE_NAMES
from tenderlake.plans.pages_sql import IS_SUCCESSFUL_FETCH, PAGE_KIND
from tenderlake.plans.records_sql import accepted_records
from tenderlake.plans.search_sql import (
    default_window,
    build_hits_query,
    with_matched_phrases,
)
from tenderlake.plans.stages_sql import (
    REFRESH_CANDIDATES,
    REFRESH_STAGES,
    USABLE_OBSERVATIONS,
)

_RECORDS = accepted_records(as_of="fetched_at")
_FETCH_DAY = utc_date("fetched_at")

_FIRST_HITS = f"""
SELECT * FROM {with_matched_phrases(_RECORDS)} ANTI JOIN tenders USING (reg_number)
WHERE stage = 'Подача заявок' AND {default_window(_FETCH_DAY)} AND len(phrases) > 0
QUALIFY record_id = min(record_id) OVER (PARTITION BY reg_number)
"""

STREAM_STANDING_SEARCH_LOAD = (
    f"SELECT {STORED_COLUMNS}, record_id, fetched_at FROM ({_FIRST_HITS})"
)

STREAM_SEARCH_ALERTS = f"""
WITH unseen AS MATERIALIZED (SELECT * FROM {_RECORDS} ANTI JOIN tenders USING (reg_number))
SELECT search_id, reg_number, record_id, fetched_at AS matched_at, price, end_date
FROM {build_hits_query("unseen", _FETCH_DAY)}
QUALIFY record_id = min(record_id) OVER (PARTITION BY search_id, reg_number)
"""

STREAM_STAGE_REFRESH = f"""
SELECT tender_id, reg_number, r.stage_id, stage_observed_at, r.stage_id <> old_stage_id AS changed
FROM ({REFRESH_STAGES}) r JOIN ({REFRESH_CANDIDATES}) USING (tender_id)
"""

STREAM_STAGE_CHANGES = f"""
WITH timely AS (
    SELECT * FROM {USABLE_OBSERVATIONS}
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY reg_number ORDER BY observation_id)
)
SELECT observation_id, reg_number,
    lag(stage_id) OVER (PARTITION BY reg_number ORDER BY observation_id) AS from_stage_id,
    stage_id AS to_stage_id, fetched_at AS changed_at
FROM timely QUALIFY from_stage_id <> to_stage_id
"""

STREAM_CRAWL_HEALTH = f"""
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
    {PAGE_KIND} AS page_kind, count(*) AS fetch_count, count(*) FILTER ({IS_SUCCESSFUL_FETCH}) AS good_count,
    count(*) FILTER (http_status IN (429, 503)) AS throttled_count,
    count(*) FILTER (http_status IS NULL) AS timeout_count,
    coalesce(sum(strlen(html)) FILTER ({IS_SUCCESSFUL_FETCH}), 0)::BIGINT AS good_bytes
FROM portal_pages GROUP BY ALL
"""


def _tracked_tenders_sql(tenders_sql: str) -> str:
    return f"""
WITH catalogue AS MATERIALIZED ({tenders_sql}),
counting AS (
    SELECT tender_id, observation_id, o.fetched_at AS seen_at,
        if(o.stage_id IN (1, 5) AND epoch_us(seen_at) > epoch_us((placed + 60)::TIMESTAMP),
            3, o.stage_id) AS seen_stage_id,
        row_number() OVER (PARTITION BY tender_id ORDER BY o.fetched_at, observation_id) AS place
    FROM catalogue t JOIN federal_laws l USING (law_id) JOIN {USABLE_OBSERVATIONS} o
        ON o.reg_number = t.reg_number AND o.law = l.law AND placed >= placement_date
    WHERE t.stage_id IN (1, 5) AND end_date <= {utc_date("seen_at")}
        AND (stage_observed_at IS NULL OR stage_observed_at < seen_at)
),
deciding AS (
    SELECT * FROM counting WINDOW own AS (PARTITION BY tender_id)
    QUALIFY place = coalesce(
        min(if(seen_stage_id IN (1, 5), NULL, place)) OVER own, max(place) OVER own)
)
SELECT tender_id, t.stage_id AS old_stage_id, coalesce(seen_stage_id, t.stage_id) AS stage_id,
    coalesce(seen_at, t.stage_observed_at) AS stage_observed_at, observation_id,
    t.* EXCLUDE (tender_id, stage_id, stage_observed_at)
FROM catalogue t LEFT JOIN deciding USING (tender_id)
"""


STREAM_DUE_STAGE_REFRESH = f"""
SELECT tender_id, old_stage_id, stage_id, stage_observed_at, observation_id
FROM ({_tracked_tenders_sql("SELECT * FROM tenders")})
"""

_EXISTING_AND_LOADED_TENDERS = f"""
SELECT *, (SELECT count(*) FROM tender_documents d WHERE d.tender_id = t.tender_id) AS files
FROM tenders t
UNION ALL BY NAME
SELECT {STORED_COLUMNS}, record_id, coalesce(len({FILE_NAMES}), 0) AS files,
    (SELECT coalesce(max(tender_id), 0) FROM tenders) + row_number() OVER () AS tender_id
FROM ({_FIRST_HITS})
"""

STREAM_LOAD_AND_REFRESH = f"""
SELECT reg_number, count(*) OVER own AS row_count, (sum(files) OVER own)::BIGINT AS document_count,
    record_id, stage_id, stage_observed_at, observation_id
FROM ({_tracked_tenders_sql(_EXISTING_AND_LOADED_TENDERS)})
WINDOW own AS (PARTITION BY reg_number) QUALIFY tender_id = min(tender_id) OVER own
"""
