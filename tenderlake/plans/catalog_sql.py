"""DuckDB reference queries for the `catalog` jobs."""

from tenderlake.plans.common_sql import DEDUPLICATED_TENDERS
from tenderlake.plans.stages_sql import REFRESH_STAGES

EXPORT_CATALOG = """
SELECT tender_id, reg_number, tender_name, price, placement_date, law, stage, method_family,
    count(DISTINCT title) AS document_count, year(placement_date)::INT AS placement_year
FROM tenders LEFT JOIN tender_documents USING (tender_id) LEFT JOIN federal_laws USING (law_id)
LEFT JOIN purchase_stages USING (stage_id) LEFT JOIN purchase_methods USING (method_id)
GROUP BY ALL
"""

SYNC_CATALOG_DATABASE = f"""
SELECT reg_number, tender_id, tender_name, price, placement_date, end_date, stage_id, document_count
FROM {DEDUPLICATED_TENDERS} JOIN (
    SELECT reg_number, count(DISTINCT title) AS document_count
    FROM tenders LEFT JOIN tender_documents USING (tender_id) GROUP BY ALL
) USING (reg_number)
"""

# Expected result of running `refresh_database_stages` on a newly published database.
REFRESHED_DATABASE = f"""
SELECT reg_number, refreshed.* EXCLUDE (observation_id), document_count
FROM ({SYNC_CATALOG_DATABASE}) JOIN ({REFRESH_STAGES}) refreshed USING (tender_id)
"""

CATALOG_INTEGRITY_AUDIT = """
WITH breaches AS (
    SELECT tender_id, unnest([
        if(tender_id > min(tender_id) OVER (PARTITION BY reg_number), 'repeated_number', NULL),
        if(l.law_id IS NULL, 'unknown_law', NULL), if(s.stage_id IS NULL, 'unknown_stage', NULL),
        if(m.method_id IS NULL, 'unknown_method', NULL),
        if(end_date < placement_date, 'ends_before_placed', NULL), if(price > 0, NULL, 'no_price'),
        if(security_pct > 100, 'security_over_100', NULL)]) AS rule_name
    FROM tenders LEFT JOIN federal_laws l USING (law_id)
    LEFT JOIN purchase_stages s USING (stage_id) LEFT JOIN purchase_methods m USING (method_id)
    UNION ALL
    SELECT tender_id, unnest([
        if(reg_number IS NULL, 'orphan_document', NULL),
        if(document_id > min(document_id) OVER (PARTITION BY tender_id, title),
            'repeated_title', NULL),
        if(doc_path <> 'docs/' || reg_number || '/' || title, 'wrong_path', NULL)])
    FROM tender_documents LEFT JOIN tenders USING (tender_id)
)
SELECT tender_id, rule_name, count(*) AS row_count FROM breaches WHERE rule_name IS NOT NULL
GROUP BY ALL
"""
