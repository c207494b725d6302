"""Tests that extraction matches a full DOM traversal and tolerates malformed markup."""

from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tenderlake.operators import extraction
from tenderlake.plans import pages
from tenderlake.sources.schemas import PAGES
from tests.support import dom
from tests.support.tables import assert_same_rows, pick


def test_extract_result_cards(spark, dataset):
    assert_same_rows(
        pages.extract_result_cards(spark, dataset.path), dom.cards(dataset.rows(PAGES))
    )


@pytest.mark.parametrize("layout", ["44", "223"])
def test_extract_details(spark, dataset, layout):
    actual_df = getattr(pages, f"extract_details_{layout}")(spark, dataset.path)
    expected = [
        pick({**page, **dom.extract_details(root, layout)}, *actual_df.columns)
        for page, root in dom.parse_pages(
            dataset.rows(PAGES), f"/notice{layout}/common-info"
        )
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "job, url_part, rows_of",
    [
        (pages.extract_contract_terms, "common-info", lambda root: [dom.terms(root)]),
        (pages.extract_labelled_values, "common-info", dom.labelled_values),
        (pages.extract_attachment_links, "/documents", dom.links),
    ],
)
def test_extracts_rows_for_each_fetch(spark, dataset, job, url_part, rows_of):
    expected = [
        {"fetch_id": page["fetch_id"], **row}
        for page, root in dom.parse_pages(dataset.rows(PAGES), url_part)
        for row in rows_of(root)
    ]
    assert_same_rows(job(spark, dataset.path), expected)


def test_cards_join_to_latest_detail_page(spark, dataset):
    expected = dom.page_records(dataset.rows(PAGES))
    assert_same_rows(pages.assemble_page_records(spark, dataset.path), expected)


def test_pending_fetches(spark, dataset):
    fetch_log = sorted(
        dataset.rows(PAGES), key=lambda page: (page["fetched_at"], page["fetch_id"])
    )
    fetched_at = {page["fetch_id"]: page["fetched_at"] for page in fetch_log}
    attempts = defaultdict(list)
    referenced_at = defaultdict(list)
    for page in fetch_log:
        attempts[page["url"]].append(page)
    for card in dom.cards(fetch_log):
        if card["law"] in ("44-ФЗ", "223-ФЗ") and "common-info" in (
            card["detail_url"] or ""
        ):
            documents_url = card["detail_url"].replace("common-info", "documents")
            for page_key in (
                (card["detail_url"], "detail"),
                (documents_url, "documents"),
            ):
                referenced_at[page_key].append(fetched_at[card["fetch_id"]])
    expected = [
        {
            "url": url,
            "page_kind": kind,
            "card_count": len(timestamps),
            "first_needed_at": min(timestamps),
            "attempts": len(attempts[url]),
            "last_status": attempts[url][-1]["http_status"] if attempts[url] else None,
        }
        for (url, kind), timestamps in referenced_at.items()
        if not any(
            row["http_status"] == 200 and row["html"] is not None
            for row in attempts[url]
        )
    ]
    assert_same_rows(pages.pending_page_fetches(spark, dataset.path), expected)


def test_extraction_coverage(spark, dataset):
    filled_by_field = defaultdict(lambda: defaultdict(list))
    for layout in ("44", "223"):
        for page, root in dom.parse_pages(
            dataset.rows(PAGES), f"/notice{layout}/common-info"
        ):
            day = page["fetched_at"].date()
            for name, text in {
                **dom.extract_details(root, layout),
                **dom.terms(root),
            }.items():
                if name not in ("law_and_method", "method_name"):
                    filled_by_field[layout, name][
                        day - timedelta(day.weekday())
                    ].append(bool(text))
    expected = []
    for (layout, name), filled_by_week in filled_by_field.items():
        prior = []
        for week, filled in sorted(filled_by_week.items()):
            expected.append(
                {
                    "week_start": week,
                    "layout": layout,
                    "field_name": name,
                    "page_count": len(filled),
                    "filled_count": sum(filled),
                    "filled_share": sum(filled) / len(filled),
                    "prior_share": sum(prior) / len(prior) if prior else None,
                    "dropped": 4 * sum(filled) * len(prior)
                    < 3 * sum(prior) * len(filled),
                }
            )
            prior += filled
    assert_same_rows(pages.extraction_coverage(spark, dataset.path), expected)


def make_pages_df(spark, html_pages):
    """Build a pages DataFrame from HTML strings, using each list index as the fetch_id."""
    df = spark.createDataFrame(
        pa.table({"place": range(len(html_pages)), "html": list(html_pages)})
    )
    columns = {
        "fetch_id": col("place"),
        "url": lit("/documents"),
        "http_status": lit(200),
    }
    return PAGES.conform(df.withColumns(columns))


def extract_field_values(spark, field_name, html_pages):
    details_df = extraction.parse_details(make_pages_df(spark, html_pages)).orderBy(
        "fetch_id"
    )
    return [row[field_name] for row in details_df.collect()]


def test_extracts_nothing_from_unrelated_sites(spark, sample):
    pages_df = make_pages_df(
        spark, [row["html"] for row in sample.sql("SELECT html FROM pages")]
    )
    assert extraction.parse_result_cards(pages_df).isEmpty()
    assert (
        extraction.parse_details(pages_df).filter("description IS NOT NULL").isEmpty()
    )


# Synthetic malformed or extreme markup that must not affect extraction of surrounding content.
EDGE_CASE_MARKUP = [
    "<div>" * 25 + "</div>" * 25,
    "<div>" * 1_000 + "</div>" * 1_000,
    "<p>" * 30,
    "</p></span></li></br>",
    "<b><i></b></i>",
    f'<i class="{" " * 20_000}"></i>',
    "<![odd[ ]]><!-- </div> --><script>'</div>'</script>",
]


def test_extreme_values_are_not_truncated(spark):
    cases = {
        "<b>я</b><br>" * 50_000: "я" * 50_000,
        "<table>" + "<tr><td>я" * 50_000 + "</table>": "я" * 50_000,
        "<p>я" * 5_000: "я" * 5_000,
        "<div>я" * 4_000: "я" * 4_000,
        "<span>" * 1_000 + "</span>я" * 1_000: "я" * 1_000,
        "Поставка</b> бумаги": "Поставка бумаги",
        "&quot;&#99999999;&nbsp;&numero;&#150;&nosuch;": '"\ufffd\xa0№–&nosuch;',
        f"&#{'0' * 5_000}65; &#{'9' * 5_000};": "A \ufffd",
    }
    render_page = "<div><span>Объект закупки</span><span>{}</span>после</div>".format
    assert extract_field_values(
        spark, "description", list(map(render_page, cases))
    ) == list(cases.values())


def test_card_fields_are_extracted_around_edge_case_markup(spark):
    template = """<p><div class="search-registry-entry-block box-shadow-search-input">{0}
        <div class="price-block__value">5 ₽</div>{0}
        <div>Размещено</div><span>МСК</span><div>01.02.2024</div>
        <div>Окончание подачи заявок</div><br><div>03.04.2024</div></div>"""
    html_pages = [
        template.format(fragment) * 2
        for fragment in [*EDGE_CASE_MARKUP, "<div>" * 4_000]
    ]
    cards_df = extraction.parse_result_cards(make_pages_df(spark, html_pages))
    fields = cards_df.select("price", "date_placed", "date_end").collect()
    assert fields == [("5 ₽", "01.02.2024", "03.04.2024")] * 2 * len(html_pages)


def test_misnested_inline_end_tag_does_not_close_card(spark):
    template = """<{0}>never closed<div class="search-registry-entry-block box-shadow-search-input">
        </{0}><div class="price-block__value">5 ₽</div></div>"""
    cards_df = extraction.parse_result_cards(
        make_pages_df(spark, [template.format(tag) for tag in ("span", "b")])
    )
    assert cards_df.select("price").collect() == [("5 ₽",)] * 2


def test_sibling_lookup_ignores_elements_with_different_parent(spark):
    template = """<{0}><{1}><span>Объект закупки</span>{2}<{1}><span>cousin</span></{0}>
        <div class="registry-entry__body-value">fallback</div>"""
    tag_pairs = [("ul", "li"), ("table", "td"), ("dl", "dd"), ("dl", "dt")]
    html_pages = [
        template.format(outer, inner, end)
        for outer, inner in tag_pairs
        for end in ("", f"</{inner}>")
    ]
    assert set(extract_field_values(spark, "description", html_pages)) == {"fallback"}


def test_attachment_links_are_extracted_around_edge_case_markup(spark):
    blocks = [
        f'<div class="attachment"><a href="u{n}" title="{n}.pdf"></a></div>'
        for n in "1234"
    ]
    render_page = "<h2>Извещение</h2><div><div>Прикрепленные файлы</div>{}</div>".format
    extracted_df = extraction.extract_from_pages(
        make_pages_df(
            spark, [render_page(fragment.join(blocks)) for fragment in EDGE_CASE_MARKUP]
        ),
        links=extraction.build_link_extractor(),
    )
    links_df = extraction.explode_links(extracted_df.select("links"))
    counts_df = links_df.groupBy("link_pos", "title", "url").count()
    assert sorted(counts_df.collect()) == [
        (n, f"{n}.pdf", f"u{n}", 7) for n in (1, 2, 3, 4)
    ]
