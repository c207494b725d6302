"""Extract result cards, detail fields and attachment links from fetched pages.

Each page is parsed once, in the task that scans it, and only if an extractor applies to it.
Python extracts the raw values; cleaning and all joins run in Spark.
"""

import operator
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, posexplode, when
from pyspark.sql.pandas.types import from_arrow_type

from tenderlake.functions.fields import header_law, extract_header_method
from tenderlake.functions.paths import (
    DETAIL_URL_MARKER,
    DOCUMENTS_URL_MARKER,
    clean_link_title,
)
from tenderlake.functions.text import null_if_empty, strip
from tenderlake.operators.markup import Element, Region, Selector
from tenderlake.vocabulary import PORTAL_URL

FETCH_COLUMNS = ("fetch_id", "fetched_at", "url")

SPAN = Selector("span")
DIV = Selector("div")
LINK = Selector("a")


@dataclass(frozen=True)
class FieldLocator:
    """Locates a value in the first matching element or, if `label` is set, in its next sibling.

    `within` restricts the label search to descendants of matching elements. With `next_div`,
    siblings other than divs are skipped.
    """

    element: Selector
    label: str | None = None
    within: Selector | None = None
    next_div: bool = False


@dataclass(frozen=True)
class PageExtractor:
    """A page filter (`applies`), an extraction function (`read`) and its Arrow type (`result`)."""

    applies: Column
    read: Callable[[Region], object]
    result: pa.DataType


# Maps each field to its locators, in priority order.
FieldRules = Mapping[str, Sequence[FieldLocator]]

# CSS classes and labels of the portal's result cards.
CARD = Selector("div", "search-registry-entry-block box-shadow-search-input")
CARD_NUMBER = Selector("div", "registry-entry__header-mid__number")
CARD_RULES: FieldRules = {
    "reg_number": [FieldLocator(CARD_NUMBER)],
    "stage": [FieldLocator(Selector("div", "registry-entry__header-mid__title"))],
    "price": [FieldLocator(Selector("div", "price-block__value"))],
    "date_placed": [FieldLocator(DIV, "Размещено", next_div=True)],
    "date_end": [FieldLocator(DIV, "Окончание подачи заявок", next_div=True)],
    "header": [FieldLocator(Selector("div", "registry-entry__header-top__title"))],
}

# CSS classes and labels of the portal's detail pages: one layout per law, plus the contract
# terms, which are the same in both layouts.
LAYOUT_44: FieldRules = {
    "method_name": [
        FieldLocator(Selector("span", "cardMainInfo__title distancedText ml-1"))
    ],
    "description": [
        FieldLocator(SPAN, "Объект закупки"),
        FieldLocator(DIV, "Объект закупки"),
        FieldLocator(Selector("div", "registry-entry__body-value")),
    ],
    "customer": [
        FieldLocator(SPAN, "Организация, осуществляющая размещение"),
        FieldLocator(
            SPAN, "Заказчик", within=Selector(classes="sectionMainInfo__body")
        ),
        FieldLocator(Selector("div", "registry-entry__body-title"), "Заказчик"),
    ],
    "platform": [FieldLocator(SPAN, "Наименование электронной")],
    "platform_url": [FieldLocator(SPAN, "Адрес электронной площадки")],
}
LAYOUT_223: FieldRules = {
    "law_and_method": [
        FieldLocator(Selector("div", "registry-entry__header-top__title", only=True))
    ],
    **LAYOUT_44,
    "platform": [*LAYOUT_44["platform"], FieldLocator(DIV, "Наименование электронной")],
    "platform_url": [
        *LAYOUT_44["platform_url"],
        FieldLocator(DIV, "Адрес электронной"),
    ],
}
RESULTS_DATE_LABELS = (
    "Дата подведения итогов",
    "Дата начала исполнения контракта",
    "Дата и время проведения закрытого аукциона",
    "Дата и время окончания подачи котировочных заявок",
)
CONTRACT_TERMS: FieldRules = {
    "deadline": [
        FieldLocator(SPAN, "Срок исполнения контракта"),
        FieldLocator(SPAN, "Сроки поставки товара"),
    ],
    "date_summing_up": [
        FieldLocator(element, label)
        for label in RESULTS_DATE_LABELS
        for element in (SPAN, Selector("div", "common-text__title"))
    ],
    "contract_enforcement": [FieldLocator(SPAN, "Размер обеспечения исполнения")],
}
# Used when a page's law is not yet known. Fields that differ between layouts are extracted twice.
BOTH_LAYOUTS: FieldRules = {
    **LAYOUT_223,
    **CONTRACT_TERMS,
    **{f"{name}_44": LAYOUT_44[name] for name in ("platform", "platform_url")},
}
DETAIL_LABELS = (
    Selector("span", "section__title"),
    Selector("div", "common-text__title"),
)

# Headings of the portal's documents pages, in priority order, and the attachment markers.
FILE_HEADINGS = (
    "Извещение, изменения о проведении",
    "Извещение",
    "Документация, изменение документации",
    "Документация по закупке",
)
FILE_HEADING = Selector("h2 div")
FILES_LABEL = "Прикрепленные файлы"
FILE_BLOCK = Selector("div", "attachment")


def is_successful_fetch() -> Column:
    """Check whether a fetch log row has HTTP status 200 and non-null HTML."""
    return col("http_status").eqNullSafe(200) & col("html").isNotNull()


def has_layout(layout: str) -> Column:
    """Check whether the URL points to a detail page with the given layout, '44' or '223'."""
    return col("url").contains(f"/notice{layout}/{DETAIL_URL_MARKER}")


def filter_detail_pages(pages: DataFrame) -> DataFrame:
    """Filter fetches to detail pages of any layout."""
    return pages.where(col("url").contains(DETAIL_URL_MARKER))


def extract_from_pages(pages: DataFrame, **extractors: PageExtractor) -> DataFrame:
    """Return the successful fetches that match any extractor, with one column per extractor.

    A column is null for pages that its extractor does not apply to.
    """
    predicates = {name: extractor.applies for name, extractor in extractors.items()}
    readers = {name: extractor.read for name, extractor in extractors.items()}
    result_type = pa.struct(
        {name: extractor.result for name, extractor in extractors.items()}
    )

    def extract_row(row: dict) -> dict:
        page = Region.of_page(row["html"])
        return {name: read(page) for name, read in readers.items() if row[name]}

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns(list(FETCH_COLUMNS)).to_struct_array()
            extracted = pa.array(
                [extract_row(row.as_py()) for row in rows], result_type
            )
            columns = [*batch.select(FETCH_COLUMNS).columns, *extracted.flatten()]
            yield pa.record_batch(columns, [*FETCH_COLUMNS, *readers])

    null_columns = [
        lit(None).cast(from_arrow_type(field.type)).alias(field.name)
        for field in result_type
    ]
    return (
        pages.where(is_successful_fetch() & reduce(operator.or_, predicates.values()))
        .select(*FETCH_COLUMNS, make_valid_utf8("html").alias("html"))
        .withColumns(predicates)
        .mapInArrow(
            extract_batches,
            pages.select(*FETCH_COLUMNS, *null_columns).schema.toNullable(),
        )
    )


def _string_struct_type(*names: str) -> pa.StructType:
    return pa.struct(dict.fromkeys(names, pa.string()))


def _extract_value(region: Region, locator: FieldLocator) -> str:
    scopes = region.outermost(locator.within) if locator.within else [region]
    element = next(
        (
            match
            for scope in scopes
            for match in scope.find(locator.element, locator.label)
        ),
        None,
    )
    if element and locator.label:
        element = region.at(
            element.next_div if locator.next_div else element.next_sibling
        )
    return region.text(element) if element else ""


def _extract_fields(region: Region, rules: FieldRules) -> dict[str, str | None]:
    """Return the first non-empty value from each field's locators. Whitespace is non-empty."""
    return {
        name: next(
            filter(None, (_extract_value(region, locator) for locator in locators)),
            None,
        )
        for name, locators in rules.items()
    }


def build_field_extractor(
    rules: FieldRules = BOTH_LAYOUTS, applies: Column | bool = True
) -> PageExtractor:
    """Build an extractor that returns one value per rule, for use with `flatten_fields`."""
    return PageExtractor(
        lit(applies), partial(_extract_fields, rules=rules), _string_struct_type(*rules)
    )


def flatten_fields(extracted: DataFrame) -> DataFrame:
    """Flatten the `fields` struct into stripped text columns, dropping rows where it is null."""
    names = extracted.schema["fields"].dataType.names
    columns = [strip(col("fields")[name]).alias(name) for name in names]
    return extracted.where(col("fields").isNotNull()).select(*FETCH_COLUMNS, *columns)


def _iter_link_attributes(region: Region, *attributes: str) -> Iterator[list[str]]:
    for link in region.find(LINK):
        if all(name in link.attributes for name in attributes):
            yield [link.attributes[name] or "" for name in attributes]


def _extract_card(card: Region) -> dict[str, str | None]:
    number_region = next(card.outermost(CARD_NUMBER), None)
    [href] = (
        next(_iter_link_attributes(number_region, "href"), [None])
        if number_region
        else [None]
    )
    return _extract_fields(card, CARD_RULES) | {"href": href}


def build_card_extractor() -> PageExtractor:
    """Build an extractor for a page's result cards, for use with `explode_cards`.

    A card with an unclosed tag never picks up values from the next card.
    """
    return PageExtractor(
        col("html").contains(CARD.classes.split()[0]),
        lambda page: [_extract_card(card) for _, card in page.apart(CARD)],
        pa.list_(_string_struct_type(*CARD_RULES, "href")),
    )


def explode_cards(extracted: DataFrame, portal_url: str = PORTAL_URL) -> DataFrame:
    """Explode `cards` into one raw row per card, with its page's fetch_id and fetched_at."""
    return (
        extracted.select(
            "fetch_id", "fetched_at", posexplode("cards").alias("index", "card")
        )
        .select(
            "fetch_id", "fetched_at", (col("index") + 1).alias("card_pos"), "card.*"
        )
        .withColumns({name: null_if_empty(strip(name)) for name in CARD_RULES})
        .withColumn("law", header_law("header"))
        .withColumn("method_extended", extract_header_method("header", "law"))
        .withColumn("detail_url", concat(lit(portal_url), "href"))
        .drop("header", "href")
    )


def parse_result_cards(pages: DataFrame, portal_url: str = PORTAL_URL) -> DataFrame:
    """Parse pages into one raw row per tender card."""
    return explode_cards(
        extract_from_pages(pages, cards=build_card_extractor()), portal_url
    )


def parse_details(pages: DataFrame, rules: FieldRules = BOTH_LAYOUTS) -> DataFrame:
    """Parse the fields of each successful fetch. Resolve `BOTH_LAYOUTS` with `choose_layout`."""
    return flatten_fields(
        extract_from_pages(pages, fields=build_field_extractor(rules))
    )


def parse_details_223(pages: DataFrame) -> DataFrame:
    """Parse the 223-ФЗ layout, where a combined header replaces the method name."""
    method = when(col("law_and_method").isNull(), col("method_name"))
    return parse_details(pages, LAYOUT_223).withColumn("method_name", method)


def choose_layout(both: DataFrame, is_223: Column) -> DataFrame:
    """Resolve the `BOTH_LAYOUTS` fields to the values for each row's layout."""
    header = when(is_223, col("law_and_method"))
    resolved_columns = {
        "law_and_method": header,
        "method_name": when(header.isNull(), col("method_name")),
        "platform": when(is_223, col("platform")).otherwise(col("platform_44")),
        "platform_url": when(is_223, col("platform_url")).otherwise(
            col("platform_url_44")
        ),
    }
    return both.withColumns(resolved_columns).drop("platform_44", "platform_url_44")


def _extract_label_value_pairs(page: Region) -> list[tuple[str, str]]:
    labels = (
        element
        for element in page.elements
        if any(selector.matches(element) for selector in DETAIL_LABELS)
    )
    pairs = ((label, page.at(label.next_sibling)) for label in labels)
    return [(page.text(label), page.text(value)) for label, value in pairs if value]


def parse_labelled_values(pages: DataFrame) -> DataFrame:
    """Return one row per label that has a next sibling, with the text of both elements."""
    text_columns = ("label_text", "value_text")
    return (
        extract_from_pages(
            pages,
            pairs=PageExtractor(
                lit(True),
                _extract_label_value_pairs,
                pa.list_(_string_struct_type(*text_columns)),
            ),
        )
        .select("fetch_id", posexplode("pairs").alias("index", "pair"))
        .select("fetch_id", (col("index") + 1).alias("pair_pos"), "pair.*")
        .withColumns({name: null_if_empty(strip(name)) for name in text_columns})
    )


def _find_blocks_under_heading(
    page: Region, heading_text: str, blocks: list[Element]
) -> Iterator[range]:
    """Yield index ranges of blocks after FILES_LABEL in each matching heading's next two divs."""
    label_positions = [
        index for index, text in enumerate(page.texts) if FILES_LABEL in text
    ]
    for heading in page.find(FILE_HEADING, heading_text):
        first_div = page.at(heading.next_div)
        first_block_index = len(blocks)
        for div in filter(None, (first_div, first_div and page.at(first_div.next_div))):
            label_index = bisect_left(label_positions, div.text_start)
            if label_index < bisect_left(label_positions, div.text_end):
                block_index = bisect_right(
                    blocks,
                    label_positions[label_index],
                    key=lambda block: block.text_start,
                )
                first_block_index = min(first_block_index, block_index)
            start = bisect_left(blocks, div.number, key=lambda block: block.number)
            stop = bisect_left(blocks, div.end, key=lambda block: block.number)
            yield range(max(start, first_block_index), stop)


def _extract_link(block: Region, portal_url: str) -> tuple[str, str] | None:
    """Extract the title and URL from a relative link with text or an absolute link with a title."""
    for span in islice(block.outermost(SPAN), 1, 2):
        for link in islice(span.find(LINK), 1, 2):
            if "href" in link.attributes:
                return span.text(link), portal_url + (link.attributes["href"] or "")
    return next(map(tuple, _iter_link_attributes(block, "title", "href")), None)


def _extract_links(page: Region, portal_url: str) -> list[tuple[str, str]]:
    blocks = list(page.apart(FILE_BLOCK))
    elements, indices = [element for element, _ in blocks], []
    for heading_text in FILE_HEADINGS:
        for block_range in sorted(
            _find_blocks_under_heading(page, heading_text, elements),
            key=lambda r: r.start,
        ):
            indices += range(
                max(block_range.start, indices[-1] + 1 if indices else 0),
                block_range.stop,
            )
        if indices:
            break
    return list(
        filter(None, (_extract_link(blocks[index][1], portal_url) for index in indices))
    )


def build_link_extractor(portal_url: str = PORTAL_URL) -> PageExtractor:
    """Build an extractor for a documents page's attachment links, for use with `explode_links`.

    Only the highest-priority heading that has attachments is used.
    """
    return PageExtractor(
        col("url").contains(f"/{DOCUMENTS_URL_MARKER}"),
        partial(_extract_links, portal_url=portal_url),
        pa.list_(_string_struct_type("title", "url")),
    )


def explode_links(df: DataFrame) -> DataFrame:
    """Explode `links` into one row per link, with its link_pos, title and url."""
    other_columns = [name for name in df.columns if name != "links"]
    return df.select(*other_columns, posexplode("links").alias("index", "link")).select(
        *other_columns,
        (col("index") + 1).alias("link_pos"),
        clean_link_title(col("link.title")).alias("title"),
        "link.url",
    )
