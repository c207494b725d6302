"""DuckDB SQL equivalents of the jobs in `lookups`."""

from tenderlake.plans.common_sql import number
from tenderlake.plans.stages_sql import LATEST_STAGE_OBSERVATION

_SCRAPED_NUMBERS = f"SELECT {number()} AS reg_number FROM raw_tenders"


def _build_lookup_query(requests_query: str, tenders_relation: str) -> str:
    return f"""
    SELECT reg_number, count(tender_id) OVER own AS row_count,
        coalesce(sum(files) OVER own, 0)::BIGINT AS document_count,
        tender_id, tender_name, price, stage_id, stage_observed_at
    FROM (SELECT DISTINCT reg_number FROM ({requests_query}) WHERE reg_number IS NOT NULL)
    LEFT JOIN {tenders_relation} USING (reg_number)
    LEFT JOIN (SELECT tender_id, count(*) AS files FROM tender_documents GROUP BY ALL)
        USING (tender_id)
    WINDOW own AS (PARTITION BY reg_number) QUALIFY row_number() OVER (own ORDER BY tender_id) = 1
    """


LOOKUP_TENDERS = _build_lookup_query(_SCRAPED_NUMBERS, "tenders")

SET_TENDER_STAGES = f"""
SELECT reg_number, tender_id, t.stage_id AS old_stage_id, o.stage_id,
    last_seen_at AS stage_observed_at
FROM tenders t JOIN ({LATEST_STAGE_OBSERVATION}) o USING (reg_number)
WHERE t.stage_observed_at IS NULL OR t.stage_observed_at < last_seen_at
"""

LOOKUP_AND_UPDATE_BY_NUMBER = _build_lookup_query(
    f"{_SCRAPED_NUMBERS} UNION ALL SELECT reg_number FROM ({LATEST_STAGE_OBSERVATION})",
    f"""(SELECT t.reg_number, tender_id, tender_name, price,
        coalesce(u.stage_id, t.stage_id) AS stage_id,
        coalesce(u.stage_observed_at, t.stage_observed_at) AS stage_observed_at
    FROM tenders t LEFT JOIN ({SET_TENDER_STAGES}) u USING (tender_id))""",
)
