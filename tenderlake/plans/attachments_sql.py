"""DuckDB reference queries for the `attachments` jobs that do not extract archives."""

from tenderlake.plans.common_sql import number, sanitize_name, strip

_NUMBERED_DOCUMENTS = "(SELECT * FROM tender_documents JOIN tenders USING (tender_id))"

DEDUPE_ATTACHMENT_LINKS = f"""
WITH cleaned AS (
    SELECT {number()} AS reg_number, {strip("replace(title, chr(13) || chr(10), '')")} AS title,
        url, row_number() OVER (ORDER BY link_pos, link_id) AS place
    FROM attachment_links
)
SELECT reg_number, title, arg_max(url, place) AS url,
    rank() OVER (PARTITION BY reg_number ORDER BY min(place))::INT AS link_rank,
    count(DISTINCT url) AS url_count
FROM cleaned WHERE reg_number IS NOT NULL AND title <> '' AND url IS NOT NULL
GROUP BY reg_number, title
"""

PENDING_DOWNLOADS = f"""
SELECT reg_number, title, url,
    CASE WHEN ready THEN 'ready' WHEN tries > 0 THEN 'failed' ELSE 'never_tried'
    END AS download_state,
    coalesce(tries, 0) AS attempts, last_attempt_at
FROM ({DEDUPE_ATTACHMENT_LINKS}) ANTI JOIN {_NUMBERED_DOCUMENTS} USING (reg_number)
LEFT JOIN (
    SELECT url, bool_or(http_status = 200 AND payload IS NOT NULL) AS ready, count(*) AS tries,
        max(fetched_at) AS last_attempt_at
    FROM attachment_blobs GROUP BY url
) USING (url)
"""

ROUTE_ATTACHMENTS = f"""
SELECT reg_number, title, link_rank, download_id, {sanitize_name("title")} AS file_name,
    lower(split_part(title, '.', -1)) AS file_extension,
    if(file_extension IN ('doc', 'zip', 'rar'), file_extension, 'plain') AS route,
    octet_length(payload) AS size_bytes, sha256(payload) AS sha256
FROM ({DEDUPE_ATTACHMENT_LINKS}) JOIN (
    SELECT * FROM attachment_blobs WHERE http_status = 200 AND payload IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, download_id DESC) = 1
) USING (url)
"""

FIND_BAD_DOWNLOADS = rf"""
SELECT reg_number, title, url, download_id, size_bytes,
    CASE WHEN size_bytes = 0 THEN 'empty' WHEN starts_with(shown, 'PK') THEN 'zip'
        WHEN starts_with(shown, 'Rar!') THEN 'rar' WHEN starts_with(shown, '%PDF-') THEN 'pdf'
        WHEN starts_with(shown, '{{\x5Crtf') THEN 'rtf'
        WHEN starts_with(shown, '\xD0\xCF\x11\xE0') THEN 'ole'
        WHEN regexp_matches(lower(shown), '^( |\\x0[9a-d])*<(html|!doctype html)') THEN 'html'
        ELSE 'other' END AS content_type
FROM ({ROUTE_ATTACHMENTS})
JOIN (SELECT download_id, url, payload::VARCHAR AS shown FROM attachment_blobs) USING (download_id)
WHERE content_type = 'empty' OR CASE file_extension
    WHEN 'zip' THEN content_type <> 'zip' WHEN 'docx' THEN content_type <> 'zip'
    WHEN 'rar' THEN content_type <> 'rar' WHEN 'pdf' THEN content_type <> 'pdf'
    WHEN 'doc' THEN content_type NOT IN ('rtf', 'ole') WHEN 'html' THEN false WHEN 'htm' THEN false
    ELSE content_type = 'html' END
"""

DOCX_BACKLOG = f"""
SELECT reg_number, title, title || 'x' AS docx_title, arg_min(doc_path, document_id) AS source_path,
    'docs/' || reg_number || '/' || title || 'x' AS target_path
FROM {_NUMBERED_DOCUMENTS} d
ANTI JOIN {_NUMBERED_DOCUMENTS} s ON s.reg_number = d.reg_number AND s.title = d.title || 'x'
WHERE title ILIKE '%.doc' GROUP BY reg_number, title
"""

RECONCILE_DOCUMENTS = f"""
WITH linked AS (
    SELECT DISTINCT reg_number, {sanitize_name("title")} AS name FROM ({DEDUPE_ATTACHMENT_LINKS})
), registered AS (
    SELECT DISTINCT reg_number, {sanitize_name("title")} AS name FROM {_NUMBERED_DOCUMENTS}
)
SELECT reg_number, count(l.name) AS linked_count, count(r.name) AS registered_count,
    count(*) - count(r.name) AS missing_count, count(*) - count(l.name) AS extra_count,
    min(l.name) FILTER (r.name IS NULL) AS first_missing
FROM linked l FULL JOIN registered r USING (reg_number, name) WHERE name <> ''
GROUP BY reg_number HAVING registered_count > 0 AND missing_count > 0
"""

DUPLICATE_PAYLOADS = f"""
SELECT sha256, size_bytes, count(*) AS file_count, count(DISTINCT reg_number) AS tender_count,
    min(reg_number) AS first_number, size_bytes * (count(*) - 1) AS saved_bytes
FROM ({ROUTE_ATTACHMENTS}) WHERE size_bytes > 0 GROUP BY sha256, size_bytes HAVING count(*) > 1
"""
