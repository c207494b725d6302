"""Parsers that extract typed values from the portal's free text. None of them raise on bad input."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    create_map,
    date_format,
    datediff,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    translate,
    try_element_at,
    when,
)

from tenderlake.functions.text import null_if_empty, strip
from tenderlake.vocabulary import STAGE_ALIASES

UNKNOWN_DEADLINE = -1

_SPACE = r"\p{IsWhite_Space}"
_DIGITS_PATTERN = "[0-9](?<![0-9][0-9])[0-9]*+"
_NUMBER_PATTERN = rf"{_DIGITS_PATTERN}(?:\.[0-9]++)?"
_DAY_MONTH_YEAR = r"([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4})"
_PERCENT_TYPE = "decimal(12,4)"


def first_number(text: Column | str) -> Column:
    """Extract the first digit sequence as a string to keep leading zeros, or null if none exists."""
    return regexp_substr(text, lit("[0-9]+"))


def has_number(text: Column) -> Column:
    """Return whether the text contains a digit. Never returns null."""
    return text.rlike("[0-9]").eqNullSafe(True)


def clean_number(text: Column | str) -> Column:
    """Extract the bare tender number, or return the text unchanged if it has no digits."""
    return coalesce(first_number(text), text)


def parse_price(text: Column | str) -> Column:
    """Parse a price such as '1 234,56 ₽', returning null if it is ambiguous or overflows."""
    normalized = translate(text, ", \xa0", ".")
    return regexp_extract(normalized, "[0-9.]+", 0).try_cast("decimal(20,2)")


def parse_date(text: Column | str) -> Column:
    """Parse day.month.year, returning null unless the entire stripped text is a valid date."""
    # Non-matching text becomes '--'. Unlike to_date, a cast never raises on calendar differences.
    pattern = rf"(?s)\A(?:{_SPACE}*{_DAY_MONTH_YEAR}{_SPACE}*|.*)\z"
    return regexp_replace(text, pattern, "$3-$2-$1").try_cast("date")


def format_date(date_col: Column | str) -> Column:
    """Format a date in the portal's dd.MM.yyyy format."""
    return date_format(date_col, "dd.MM.yyyy")


def fold_stage_alias(label: Column) -> Column:
    """Map the portal's alternative spelling of a stage to its canonical name."""
    aliases = create_map(
        *[lit(name) for pair in STAGE_ALIASES.items() for name in pair]
    )
    return coalesce(try_element_at(aliases, label), label)


def canonical_stage(text: Column | str) -> Column:
    """Strip a stage label and return its canonical name, or null if it is blank."""
    return null_if_empty(fold_stage_alias(strip(text)))


def header_law(header: Column | str) -> Column:
    """Extract the law, such as '44-ФЗ', from a card header, or null if there is none."""
    return regexp_substr(header, lit(f"{_DIGITS_PATTERN}-ФЗ"))


def extract_header_method(header: Column | str, law: Column | str) -> Column:
    """Extract the procurement method by removing the law from a card header; null without a law."""
    return null_if_empty(strip(replace(replace(header, law), lit("\n"))))


def split_law_and_method(header: Column | str) -> tuple[Column, Column]:
    """Split a stripped header into the law (first word) and method (the rest, single-spaced)."""
    parts = split(header, f"{_SPACE}+")
    return get(parts, 0), array_join(F.slice(parts, 2, size(parts)), " ")


def _extract_date_token(text: Column) -> Column:
    return regexp_extract(text, rf"{_DIGITS_PATTERN}\.[0-9]++\.[0-9]++", 0)


def _extract_day_count(deadline: Column) -> Column:
    day_count = regexp_extract(deadline, "[0-9]+", 0).try_cast("int")
    return when(_extract_date_token(deadline) == "", day_count)


def deadline_days(deadline: Column, results_date: Column) -> Column:
    """Return the days from the results date to the deadline, else the stated day count, else -1."""
    day_diff = datediff(
        parse_date(_extract_date_token(deadline)),
        parse_date(_extract_date_token(results_date)),
    )
    return coalesce(day_diff, _extract_day_count(deadline), lit(UNKNOWN_DEADLINE))


def legacy_deadline_days(deadline: Column, results_date: Column) -> Column:
    """Reproduce the deadline days stored in older catalogue rows.

    The legacy logic ignores a stated day count whenever a results date is present, and cannot
    parse a results date that includes a time.
    """
    day_diff = datediff(
        parse_date(_extract_date_token(deadline)), parse_date(results_date)
    )
    return (
        when(results_date.isNotNull(), coalesce(day_diff, lit(UNKNOWN_DEADLINE)))
        .when(deadline.isNull(), UNKNOWN_DEADLINE)
        .otherwise(_extract_day_count(deadline))
    )


def _percent(rate: Column, amount: Column, price: Column) -> Column:
    """Return the rate if present, else the amount as a percentage of the price, else 0.

    Decimal division followed by the cast would round twice. Integer division into steps of
    0.00001% avoids that. A step has nine decimal places, so further digits cannot affect the result.
    """
    value = regexp_extract(amount, r"^[0-9]+(?:\.[0-9]{1,9})?", 0).try_cast(
        "decimal(33,9)"
    )
    num_steps = call_function("div", value, price * lit(Decimal("0.0000001")))
    amount_pct = when(value < price * 1_000_000, num_steps * lit(Decimal("0.00001")))
    percent = when(rate != "", rate.try_cast(_PERCENT_TYPE))
    percent = percent.otherwise(amount_pct.try_cast(_PERCENT_TYPE))
    return coalesce(percent, lit(0).cast(_PERCENT_TYPE))


def security_pct(text: Column, price: Column) -> Column:
    """Parse the contract security, given as a rate or an amount, into a percentage of the price."""
    normalized = replace(regexp_replace(text, f"{_SPACE}+", ""), lit(","), lit("."))
    rate = regexp_extract(normalized, f"({_NUMBER_PATTERN})%", 1)
    return _percent(rate, regexp_extract(normalized, _NUMBER_PATTERN, 0), price)


def legacy_security_pct(text: Column, price: Column) -> Column:
    """Reproduce the security percentage stored in older catalogue rows.

    The legacy logic reads only the digits next to '%', so '0,5 %' parses as 5, and cannot parse
    an amount containing a comma or a regular space.
    """
    normalized = replace(strip(text), lit("\xa0"))
    rate = regexp_extract(normalized, f"({_DIGITS_PATTERN}){_SPACE}?%", 1)
    amount_text = strip(regexp_extract(normalized, f"[0-9{_SPACE}.,]+", 0))
    return _percent(
        rate, regexp_extract(amount_text, rf"\A{_NUMBER_PATTERN}\z", 0), price
    )
