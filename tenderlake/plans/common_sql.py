"""Shared SQL fragments for the *_sql modules.

Those modules implement the jobs as DuckDB reference queries, which assume default arguments and are
not designed to scale. They are only used by tests, which compare each job's output with its query's.
"""

AS_OF = "TIMESTAMPTZ '2024-03-31 12:00:00+00'"
TODAY = "DATE '2024-03-31'"
SPACE = r"[\s\p{Z}\x0B\x85]"
IS_IT = "coalesce(len(list_filter(okpd2_codes, lambda c: c LIKE '62.0%')) > 0, false)"
FIRST_CODE = "list_filter(okpd2_codes, lambda c: c IS NOT NULL)[1]"
QUARTER = "strftime(placement_date, '%Y') || '-Q' || quarter(placement_date)"
MONTH = "coalesce(strftime(placement_date, '%Y-%m'), 'unknown')"
DEDUPLICATED_TENDERS = """(
    SELECT * FROM tenders QUALIFY tender_id = min(tender_id) OVER (PARTITION BY reg_number))"""
STORED_COLUMNS = """reg_number, tender_name, customer_name, platform_name, platform_url, price,
    placement_date, end_date, law_id, stage_id, method_id, method_extended, security_pct,
    deadline_days"""


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def text_or_empty(text: str) -> str:
    return f"coalesce({strip(text)}, '')"


def number(text: str = "reg_number") -> str:
    return f"nullif(regexp_extract({text}, '[0-9]+'), '')"


def parse_dotted_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({strip(text)}, '\d\d?\.\d\d?\.\d\d\d\d')
        AND {strip(text)} NOT LIKE '%0000' THEN try_strptime({strip(text)}, '%d.%m.%Y')::DATE END"""


def normalize_stage_alias(label: str) -> str:
    return f"""CASE {label} WHEN 'Определение поставщика завершено' THEN 'Закупка завершена'
        WHEN 'Определение поставщика отменено' THEN 'Закупка отменена' ELSE {label} END"""


def words(text: str) -> str:
    return rf"regexp_extract_all(replace(lower(coalesce({text}, '')), 'ё', 'е'), '[\pL\p{{Nd}}]+')"


def name_key(text: str) -> str:
    return f"coalesce(array_to_string({words(text)}, ' '), '')"


def sanitize_name(name: str) -> str:
    basename = f"replace(split_part({name}, '/', -1), ' ', '_')"
    return rf"regexp_replace({basename}, '[()№,«»+\[\]]', '', 'g')"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def hours(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"
