"""DuckDB SQL equivalents of the record-based jobs in `loading`."""

from tenderlake.plans.common_sql import DEDUPLICATED_TENDERS, STORED_COLUMNS, number
from tenderlake.plans.records_sql import accepted_records
from tenderlake.plans.search_sql import build_hits_query

FILE_NAMES = (
    "list_distinct(list_filter(flatten(attached_files), lambda name: name <> ''))"
)
_IS_EARLIEST_RECORD = (
    "row_number() OVER (PARTITION BY reg_number ORDER BY fetched_at, record_id) = 1"
)

LOAD_SCRAPED_RECORDS = f"""
SELECT {STORED_COLUMNS}, record_id, coalesce(len({FILE_NAMES}), 0) AS document_count
FROM {accepted_records()} ANTI JOIN tenders USING (reg_number) QUALIFY {_IS_EARLIEST_RECORD}
"""

SEARCH_AND_LOAD = f"""
SELECT * EXCLUDE (fetched_at) FROM (
    SELECT reg_number, record_id, tender_name, price, stage_id, fetched_at,
        count(*) AS search_count, min(search_id) AS first_search_id
    FROM {build_hits_query(accepted_records())} ANTI JOIN tenders USING (reg_number) GROUP BY ALL)
QUALIFY {_IS_EARLIEST_RECORD}
"""

UPSERT_AMENDED_TENDERS = f"""
WITH latest AS (
    SELECT * FROM {accepted_records()}
    QUALIFY row_number() OVER (PARTITION BY reg_number ORDER BY fetched_at DESC, record_id DESC) = 1
), merged AS (
    SELECT reg_number, s.fetched_at, t.updated_at,
        t.updated_at IS NULL OR t.updated_at < s.fetched_at AS applies,
        coalesce(if(applies, nullif(s.tender_name, ''), NULL), t.tender_name) AS new_name,
        coalesce(if(applies, s.price, NULL), t.price) AS new_price,
        coalesce(if(applies, s.end_date, NULL), t.end_date) AS new_end,
        CASE WHEN tender_id IS NULL THEN 'inserted'
            WHEN new_name IS DISTINCT FROM t.tender_name OR new_price IS DISTINCT FROM t.price
                OR new_end IS DISTINCT FROM t.end_date THEN 'updated'
            ELSE 'unchanged' END AS merge_action
    FROM {DEDUPLICATED_TENDERS} t FULL JOIN latest s USING (reg_number)
)
SELECT reg_number, merge_action,
    if(merge_action = 'inserted', coalesce(new_name, ''), new_name) AS tender_name,
    new_price AS price, new_end AS end_date,
    if(merge_action = 'unchanged', updated_at, fetched_at) AS updated_at
FROM merged
"""

REGISTER_DOCUMENTS = f"""
SELECT DISTINCT tender_id, title, 'docs/' || reg_number || '/' || title AS doc_path
FROM (SELECT {number()} AS reg_number, unnest({FILE_NAMES}) AS title FROM raw_tenders)
JOIN {DEDUPLICATED_TENDERS} USING (reg_number)
ANTI JOIN (SELECT reg_number, title FROM tender_documents JOIN tenders USING (tender_id))
    USING (reg_number, title)
"""
