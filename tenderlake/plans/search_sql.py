"""DuckDB SQL equivalents of the `search` jobs."""

from tenderlake.plans.common_sql import (
    FIRST_CODE,
    IS_IT,
    MONTH,
    TODAY,
    normalize_stage_alias,
    strip,
    words,
)


def _non_empty_labels(labels: str) -> str:
    return f"coalesce(list_filter({labels}, lambda x: x <> ''), [])"


def _stems(text: str) -> str:
    stem = "left(w, greatest(3, length(rtrim(w, 'аеиоуыэюяйь'))))"
    return f"list_transform({words(text)}, lambda w: {stem})"


_SEARCHES = f"""(
    SELECT *, {_stems("search_text")} AS stems, {strip("search_text")} AS number_text,
        {_non_empty_labels("law_names")} AS laws, {_non_empty_labels("method_families")} AS families,
        list_transform({_non_empty_labels("stage_names")}, lambda x: {normalize_stage_alias("x")}) AS stages
    FROM saved_searches)"""

INVALID_SEARCHES = f"""
SELECT search_id, 'law' AS label_kind, law AS unknown_label
FROM (SELECT search_id, unnest(laws) AS law FROM {_SEARCHES}) ANTI JOIN federal_laws USING (law)
UNION
SELECT search_id, 'stage', stage FROM (SELECT search_id, unnest(stages) AS stage FROM {_SEARCHES})
ANTI JOIN purchase_stages USING (stage)
"""

_VALIDATED_SEARCHES = f"""(
    SELECT *, search_id NOT IN (SELECT search_id FROM ({INVALID_SEARCHES})) AS is_valid
    FROM {_SEARCHES})"""

_NAME_FILTER = (
    "len(list_filter(stems, lambda x: NOT contains(name_words, ' ' || x))) = 0"
)
_CATEGORY_FILTER = "(it_only IS NOT TRUE OR is_it)"
_METHOD_FILTER = """(len(families) = 0 OR list_has_any(families, own_families)
    OR list_has_all(families, ['Электронный аукцион', 'Запрос котировок', 'Открытый конкурс']))"""


def _enrich_tenders(tenders: str = "tenders") -> str:
    return f"""(
    SELECT t.*, l.law, stage, m.method_family, {IS_IT} AS is_it,
        concat(' ', array_to_string({words("tender_name")}, ' ')) AS name_words,
        if(t.method_code IS NULL, [m.method_family], c.code_families) AS own_families
    FROM {tenders} t LEFT JOIN federal_laws l USING (law_id)
    LEFT JOIN purchase_stages USING (stage_id) LEFT JOIN purchase_methods m USING (method_id)
    LEFT JOIN (
        SELECT law, method_code, list(method_family) AS code_families FROM method_codes GROUP BY ALL
    ) c ON c.law = l.law AND c.method_code = t.method_code)"""


def default_window(today: str = TODAY) -> str:
    return f"placement_date >= {today} - INTERVAL 12 MONTH AND end_date >= {today}"


def _attribute_filter(today: str = TODAY) -> str:
    return f"""is_valid AND (len(laws) = 0 OR list_contains(laws, law))
        AND (len(stages) = 0 OR list_contains(stages, stage))
        AND (min_price IS NULL OR price >= min_price) AND (max_price IS NULL OR price <= max_price)
        AND (placed_from IS NULL OR placement_date >= placed_from)
        AND (closes_from IS NULL OR end_date >= closes_from)
        AND (coalesce(placed_from, closes_from) IS NOT NULL OR {default_window(today)})"""


def build_hits_query(tenders: str = "tenders", today: str = TODAY) -> str:
    """Build a subquery joining each valid search to the tenders that match all its filters."""
    return f"""(
    SELECT * FROM {_VALIDATED_SEARCHES} JOIN {_enrich_tenders(tenders)}
    ON {_attribute_filter(today)} AND {_METHOD_FILTER} AND {_CATEGORY_FILTER}
        AND (number_text = reg_number OR {_NAME_FILTER}))"""


def with_matched_phrases(tenders: str = "tenders") -> str:
    """Build a subquery that adds `phrases`, the standing phrases matching each tender's name."""
    return f"""(
    SELECT *, list_filter(['сайт', 'разработка сайта', 'мобильное приложение'], lambda phrase:
        len(list_filter({_stems("phrase")}, lambda x: NOT contains(name_words, ' ' || x))) = 0
    ) AS phrases FROM {_enrich_tenders(tenders)})"""


SEARCH_TENDERS = f"""
SELECT tender_id, reg_number, tender_name, customer_name, price, placement_date, end_date, law,
    stage, updated_at
FROM {_enrich_tenders()} WHERE {default_window()}
"""

SEARCH_BY_KEYWORDS = f"""
SELECT search_id, tender_id, number_text = reg_number AS by_number
FROM {_SEARCHES} JOIN {_enrich_tenders()} ON len(stems) > 0 AND (number_text = reg_number OR {_NAME_FILTER})
"""

SEARCH_BY_ATTRIBUTES = f"""
SELECT search_id, is_valid, count(tender_id) AS hit_count,
    coalesce(sum(price), 0)::DECIMAL(30, 2) AS total_price
FROM {_VALIDATED_SEARCHES} LEFT JOIN {_enrich_tenders()} ON {_attribute_filter()} GROUP BY ALL
"""

SEARCH_BY_METHOD_AND_CATEGORY = f"""
SELECT search_id, count(tender_id) FILTER ({_METHOD_FILTER}) AS method_hits,
    count(tender_id) FILTER ({_CATEGORY_FILTER}) AS category_hits,
    count(tender_id) FILTER ({_METHOD_FILTER} AND {_CATEGORY_FILTER}) AS both_hits
FROM {_SEARCHES} LEFT JOIN {_enrich_tenders()} ON {_METHOD_FILTER} OR {_CATEGORY_FILTER} GROUP BY ALL
"""

MATCH_SAVED_SEARCHES = f"SELECT search_id, tender_id, reg_number, price, end_date FROM {build_hits_query()}"

SEARCH_FIRST_PAGE = f"""
SELECT search_id, row_number() OVER (PARTITION BY search_id
        ORDER BY updated_at DESC NULLS LAST, reg_number, tender_id)::INT AS hit_rank,
    tender_id, reg_number, updated_at, count(*) OVER (PARTITION BY search_id) AS total_hits
FROM {build_hits_query()} QUALIFY hit_rank <= 50
"""

SEARCH_FACETS = f"""
SELECT search_id, facet, coalesce(label, 'unknown') AS facet_value, count(*) AS hit_count,
    min(price) AS min_price, max(price) AS max_price
FROM (
    SELECT search_id, price, unnest(['law', 'stage', 'method_family', 'month']) AS facet,
        unnest([law, stage, method_family, {MONTH}]) AS label
    FROM {build_hits_query()})
GROUP BY ALL
"""

STANDING_SEARCH_COVERAGE = f"""
SELECT phrase, count(tender_id) AS hit_count, count({FIRST_CODE}) AS coded_hits,
    count(*) FILTER (is_it) AS it_hits, count(*) FILTER (len(phrases) = 1) AS sole_hits,
    it_hits / nullif(coded_hits, 0) AS it_precision,
    it_hits / (SELECT nullif(count(*), 0) FROM tenders WHERE {IS_IT}) AS it_recall
FROM (SELECT unnest(['сайт', 'разработка сайта', 'мобильное приложение', 'any']) AS phrase)
LEFT JOIN {with_matched_phrases()} ON list_contains(phrases, phrase) OR phrase = 'any' AND len(phrases) > 0
GROUP BY phrase
"""

SUGGEST_SEARCH_KEYWORDS = f"""
WITH counted AS (
    SELECT word, count(*) AS tender_count, count(*) FILTER (is_it) AS it_count,
        it_count / tender_count AS it_share
    FROM (
        SELECT is_it, unnest(list_distinct({words("tender_name")})) AS word FROM {with_matched_phrases()}
        WHERE {FIRST_CODE} IS NOT NULL AND len(phrases) = 0)
    WHERE length(word) >= 4 GROUP BY word
)
SELECT row_number() OVER (ORDER BY it_count DESC, tender_count, word)::INT AS word_rank, *
FROM counted WHERE it_count >= 5 AND it_count * 5 >= tender_count * 4 QUALIFY word_rank <= 100
"""
