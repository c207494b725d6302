"""DuckDB SQL equivalent of the `pages` job that needs no HTML parsing."""

PAGE_KIND = """CASE WHEN contains(url, 'results.html') THEN 'results'
    WHEN contains(url, 'common-info') THEN 'detail'
    WHEN contains(url, 'documents') THEN 'documents' ELSE 'other' END"""
IS_SUCCESSFUL_FETCH = "http_status = 200 AND html IS NOT NULL"

LATEST_PAGES = f"""
SELECT * FROM (
    SELECT url, {PAGE_KIND} AS page_kind, count(*) AS fetch_count,
        count(*) FILTER ({IS_SUCCESSFUL_FETCH}) AS good_count,
        count(DISTINCT html) FILTER ({IS_SUCCESSFUL_FETCH}) AS version_count
    FROM portal_pages GROUP BY url
) LEFT JOIN (
    SELECT url, fetch_id, fetched_at, sha256(html) AS html_sha256 FROM portal_pages WHERE {IS_SUCCESSFUL_FETCH}
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
) USING (url)
"""
