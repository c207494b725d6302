"""DuckDB SQL equivalents of the `records` jobs."""

from tenderlake.plans.common_sql import (
    AS_OF,
    SPACE,
    STORED_COLUMNS,
    parse_dotted_date,
    normalize_stage_alias,
    number,
    strip,
    text_or_empty,
    utc_date,
)

_RECORDS = "(SELECT DISTINCT * FROM raw_tenders)"

CLEAN_CARD_FIELDS = rf"""
SELECT record_id, coalesce({number()}, reg_number) AS reg_number,
    CASE WHEN regexp_full_match(run, '\d+\.?\d*|\.\d+') THEN try_cast(run AS DECIMAL(20, 2))
    END AS price,
    {parse_dotted_date("date_placed")} AS placement_date, {parse_dotted_date("date_end")} AS end_date,
    nullif({normalize_stage_alias(strip("stage"))}, '') AS stage
FROM (
    SELECT *, regexp_extract(
        regexp_replace(replace(price, ',', '.'), '[ \xA0]', '', 'g'), '[0-9.]+') AS run
    FROM {_RECORDS})
"""

RESOLVE_LAW_AND_METHOD = f"""
WITH stripped AS (
    SELECT record_id, {text_or_empty("law")} AS card_law,
        {text_or_empty("law_and_method")} AS header, {text_or_empty("method_name")} AS given,
        {text_or_empty("method_extended")} AS extended
    FROM {_RECORDS}
), overridden AS (
    SELECT record_id, extended, regexp_split_to_array(header, '{SPACE}+') AS parts,
        if(header <> '', parts[1], card_law) AS law,
        CASE WHEN header <> '' THEN coalesce(array_to_string(parts[2:], ' '), '')
            WHEN card_law = '223-ФЗ' AND extended = 'Прочие' THEN 'Прочие' ELSE given END AS name
    FROM stripped
), matched AS (
    SELECT *, (
        SELECT min(method_id) FROM purchase_methods
        WHERE {strip("alt_name")} <> ''
            AND contains(lower(if(name = '', extended, name)), lower(alt_name))) AS method_id
    FROM overridden
)
SELECT record_id, law, law_id, if(name = '', coalesce(alt_name, ''), name) AS method_name,
    if(extended = '' OR method_id IS NOT NULL AND name <> '', name, extended) AS method_extended,
    method_id
FROM matched LEFT JOIN purchase_methods USING (method_id) LEFT JOIN federal_laws USING (law)
"""

DERIVE_DEADLINES = rf"""
WITH tokens AS (
    SELECT *, regexp_extract(deadline, '\d+\.\d+\.\d+') AS due,
        regexp_extract(date_summing_up, '\d+\.\d+\.\d+') AS decided,
        if(due = '', try_cast({number("deadline")} AS INT), NULL) AS day_count
    FROM {_RECORDS}
)
SELECT record_id,
    coalesce(day_count, {parse_dotted_date("due")} - {parse_dotted_date("decided")}, -1)::INT AS deadline_days,
    CASE WHEN date_summing_up IS NOT NULL
            THEN coalesce({parse_dotted_date("due")} - {parse_dotted_date("date_summing_up")}, -1)
        WHEN deadline IS NULL THEN -1 ELSE day_count END::INT AS legacy_days
FROM tokens
"""


def _percent(rate: str, amount: str) -> str:
    amount_micros = (
        f"(try_cast(nullif({amount}, '') AS DECIMAL(30, 6)) * 1000000)::HUGEINT"
    )
    price_kopecks = "nullif(price * 100, 0)::HUGEINT"
    scaled_pct = f"({amount_micros} * 200 + {price_kopecks}) // (2 * {price_kopecks})"
    return f"""coalesce(if({rate} <> '', try_cast({rate} AS DECIMAL(12, 4)),
        try_cast({scaled_pct} AS DECIMAL(12, 0)) * 0.0001), 0)::DECIMAL(12, 4)"""


DERIVE_CONTRACT_SECURITY = rf"""
WITH figures AS (
    SELECT record_id, c.price,
        replace(regexp_replace(contract_enforcement, '{SPACE}', '', 'g'), ',', '.') AS compact,
        regexp_extract(compact, '(\d+(\.\d+)?)%', 1) AS rate,
        regexp_extract(compact, '\d+(\.\d+)?') AS amount,
        replace({strip("contract_enforcement")}, chr(160), '') AS loose,
        regexp_extract(loose, '(\d+){SPACE}?%', 1) AS old_rate,
        {strip(f"regexp_extract(loose, '([0-9.,]|{SPACE})+')")} AS run,
        if(regexp_full_match(run, '\d+(\.\d+)?'), run, '') AS old_amount
    FROM {_RECORDS} JOIN ({CLEAN_CARD_FIELDS}) c USING (record_id)
)
SELECT record_id, {_percent("rate", "amount")} AS security_pct,
    {_percent("old_rate", "old_amount")} AS legacy_pct
FROM figures
"""

QUARANTINE_BAD_RECORDS = f"""
SELECT record_id, r.reg_number AS raw_number,
    CASE WHEN {text_or_empty("r.law")} NOT IN ('44-ФЗ', '223-ФЗ') THEN 'unsupported_law'
        WHEN {number("r.reg_number")} IS NULL THEN 'no_number'
        WHEN {strip("date_placed")} <> '' AND placement_date IS NULL
            OR {strip("date_end")} <> '' AND end_date IS NULL THEN 'bad_date'
        WHEN {strip("r.price")} <> '' AND c.price IS NULL THEN 'bad_price'
        WHEN method_id IS NULL THEN 'no_method'
        WHEN c.stage IS NULL THEN 'no_stage' END AS reject_reason
FROM {_RECORDS} r
JOIN ({CLEAN_CARD_FIELDS}) c USING (record_id) JOIN ({RESOLVE_LAW_AND_METHOD}) USING (record_id)
WHERE reject_reason IS NOT NULL
"""


def accepted_records(as_of: str = AS_OF) -> str:
    """Return a subquery of cleaned, accepted records with their raw fetch time, codes and files."""
    return f"""(
    SELECT record_id, c.reg_number, {text_or_empty("description")} AS tender_name,
        {text_or_empty("customer")} AS customer_name, {text_or_empty("platform")} AS platform_name,
        {text_or_empty("r.platform_url")} AS platform_url, c.price, placement_date, end_date,
        law_id, if(s.stage_id IN (1, 5) AND epoch_us(placement_date + 60) < epoch_us({as_of}),
            3, s.stage_id) AS stage_id,
        method_id, m.method_extended, security_pct, deadline_days,
        fetched_at, method_code, okpd2_codes, attached_files
    FROM {_RECORDS} r
    JOIN ({CLEAN_CARD_FIELDS}) c USING (record_id)
    JOIN ({RESOLVE_LAW_AND_METHOD}) m USING (record_id)
    JOIN ({DERIVE_DEADLINES}) USING (record_id) JOIN ({DERIVE_CONTRACT_SECURITY}) USING (record_id)
    LEFT JOIN purchase_stages s ON s.stage = c.stage
    ANTI JOIN ({QUARANTINE_BAD_RECORDS}) USING (record_id))"""


NORMALIZE_RECORDS = f"SELECT record_id, {STORED_COLUMNS} FROM {accepted_records()}"

UNMAPPED_LABELS = f"""
WITH resolved AS ({RESOLVE_LAW_AND_METHOD}), unmapped AS (
    SELECT record_id, 'law' AS label_kind, law AS label_text FROM resolved WHERE law_id IS NULL
    UNION ALL
    SELECT record_id, 'method', if(method_name = '', method_extended, method_name)
    FROM resolved WHERE method_id IS NULL
    UNION ALL
    SELECT record_id, 'stage', coalesce(stage, '')
    FROM ({CLEAN_CARD_FIELDS}) ANTI JOIN purchase_stages USING (stage)
)
SELECT label_kind, label_text, count(*) AS record_count, count(DISTINCT {number()}) AS tender_count,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM unmapped JOIN {_RECORDS} USING (record_id) GROUP BY ALL
"""

LOAD_FUNNEL_BY_DAY = f"""
WITH outcomes AS (
    SELECT record_id, {utc_date("fetched_at")} AS fetch_date,
        CASE WHEN reject_reason IS NOT NULL THEN reject_reason
            WHEN {number("r.reg_number")} IN (SELECT reg_number FROM tenders) THEN 'already_stored'
            WHEN rank() OVER (PARTITION BY {number()}, reject_reason
                ORDER BY fetched_at, record_id) = 1 THEN 'inserted'
            ELSE 'repeat' END AS outcome
    FROM raw_tenders r LEFT JOIN ({QUARANTINE_BAD_RECORDS}) USING (record_id)
)
SELECT fetch_date, outcome, count(DISTINCT record_id) AS record_count, count(*) AS delivered_rows,
    record_count / sum(record_count) OVER (PARTITION BY fetch_date) AS day_share
FROM outcomes GROUP BY fetch_date, outcome
"""

TENDER_AMENDMENTS = f"""
WITH scrapes AS (
    SELECT record_id, c.reg_number, fetched_at,
        lag(c.price IGNORE NULLS) OVER earlier AS old_price, c.price AS new_price,
        lag(end_date IGNORE NULLS) OVER earlier AS old_end_date, end_date AS new_end_date
    FROM {_RECORDS} r JOIN ({CLEAN_CARD_FIELDS}) c USING (record_id)
    WHERE {number("r.reg_number")} IS NOT NULL
    WINDOW earlier AS (PARTITION BY c.reg_number ORDER BY fetched_at, record_id)
)
SELECT *, coalesce(old_price <> new_price, false) AS price_changed,
    coalesce(old_end_date <> new_end_date, false) AS end_changed
FROM scrapes WHERE price_changed OR end_changed
"""
