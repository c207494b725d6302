"""Example-based tests for the column functions."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tenderlake.functions import dates, fields, paths, text

MILLION = Decimal("1000000.00")


def evaluate(spark, function, arg_types, cases):
    """Apply a column function to each case, a tuple of arguments matching `arg_types`."""
    schema = ", ".join(
        f"argument_{index} {data_type}" for index, data_type in enumerate(arg_types)
    )
    df = spark.createDataFrame(cases, schema)
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


EXAMPLES = {
    fields.clean_number: {"№ 0123 x 4": "0123", "б/н": "б/н", "٣": "٣", None: None},
    fields.parse_price: {
        "1\xa0234 567,89 ₽": Decimal("1234567.89"),
        "2,005": Decimal("2.01"),
        "5 руб.": Decimal(5),
        "1.234,56": None,
        "Цена не задана.": None,
        "999999999999999999,995": None,
    },
    fields.parse_date: {
        "\n1.3.2024 ": date(2024, 3, 1),
        "10.10.1582": date(1582, 10, 10),
        **dict.fromkeys(
            ("31.02.2024", "29.02.1500", "1.3.24", "1.3.2024 10:00", "2024-03-01", "")
        ),
    },
    fields.canonical_stage: {
        " Определение поставщика отменено\xa0": "Закупка отменена",
        "ПОДАЧА ЗАЯВОК": "ПОДАЧА ЗАЯВОК",
        "\t": None,
    },
    fields.header_law: {"по 223-ФЗ и 44-ФЗ": "223-ФЗ", "44 - ФЗ": None},
    paths.sanitize_file_name: {
        "d/ТЗ №1 (ред, «А»)+[2].pdf": "ТЗ_1_ред_А2.pdf",
        "dir/": "",
    },
    paths.file_extension: {"a.tar.ZIP": "zip", "README": "readme", "a.": ""},
    paths.url_host: {" HTTPS://www.Etp.example/a ": "etp.example", "http://": None},
    text.name_key: {'МБУ  «Ёлка-2»,\n"_x_"': "мбу елка 2 x", "—": "", None: ""},
    text.stems: {
        "Мобильное приложение": ["мобильн", "приложен"],
        "идея и идеи": ["иде", "и"],
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_single_argument_string_functions(spark, function):
    cases = EXAMPLES[function]
    results = evaluate(spark, function, ["string"], [(case,) for case in cases])
    assert dict(zip(cases, results)) == cases


def test_deadline_days_under_current_and_legacy_rules(spark):
    cases = [
        ("до 31.12.2024", "15.03.2024", 291, 291),
        ("10.03.2024", "15.03.2024", -5, -5),
        ("31.12.2024", "15.03.2024 10:00", 291, -1),
        ("30 дней", "15.03.2024", 30, -1),
        ("30 дней", None, 30, 30),
        ("31.12.2024", None, -1, None),
        ("по заявкам", None, -1, None),
        (None, None, -1, -1),
    ]
    arguments = [case[:2] for case in cases]
    for index, rule in enumerate(
        (fields.deadline_days, fields.legacy_deadline_days), 2
    ):
        assert evaluate(spark, rule, ["string"] * 2, arguments) == [
            case[index] for case in cases
        ]


def test_security_pct_under_current_and_legacy_rules(spark):
    cases = [
        ("0,5 %", MILLION, "0.5", "5"),
        ("10,00 %", MILLION, "10", "0"),
        ("50\xa0000,00 ₽ (5 %)", None, "5", "5"),
        ("50\xa0000 ₽", MILLION, "5", "5"),
        ("50 000 ₽", MILLION, "5", "0"),
        ("500", Decimal(0), "0", "0"),
        ("не требуется", MILLION, "0", "0"),
        ("0.5", MILLION, "0.0001", "0.0001"),
        ("0.499999999999", MILLION, "0", "0"),
        ("999999999999.5", MILLION, "0", "0"),
    ]
    arguments = [case[:2] for case in cases]
    for index, rule in enumerate((fields.security_pct, fields.legacy_security_pct), 2):
        expected = [Decimal(case[index]) for case in cases]
        assert evaluate(spark, rule, ["string", "decimal(20,2)"], arguments) == expected


def test_utc_date_ignores_session_timezone(spark, harsh):
    timestamps = [
        datetime(year, 12, 31, 23, 59, tzinfo=timezone.utc) for year in (1969, 2023)
    ]
    actual = evaluate(
        spark, dates.utc_date, ["timestamp"], [(ts,) for ts in timestamps]
    )
    assert actual == [ts.date() for ts in timestamps]
