"""Unoptimized reference page extraction, using a DOM built with the standard library's HTML parser."""

import re
from html.parser import HTMLParser
from itertools import pairwise

HOST = "https://portal.example"
VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
INLINE_TAGS = {"a", "b", "i", "span"}
SELF_ENDING_TAGS = {"tr": {"tr", "td"}, "td": {"td"}, "li": {"li"}}


class Element:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.content = []
        self.classes = (self.attributes.get("class") or "").split()

    @property
    def children(self):
        return [node for node in self.content if isinstance(node, Element)]

    @property
    def later_siblings(self):
        siblings = self.parent.children
        return siblings[siblings.index(self) + 1 :]

    @property
    def text(self):
        return "".join(
            node if isinstance(node, str) else node.text for node in self.content
        )

    def says(self, phrase):
        return not phrase or any(
            phrase in node for node in self.content if isinstance(node, str)
        )

    def find_all(self, tags="", classes="", saying=""):
        matches = []
        for child in self.children:
            tag_matches = not tags or child.tag in tags.split()
            if (
                tag_matches
                and set(classes.split()) <= set(child.classes)
                and child.says(saying)
            ):
                matches.append(child)
            matches += child.find_all(tags, classes, saying)
        return matches


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element()

    def handle_starttag(self, tag, attributes):
        while self.open.tag in SELF_ENDING_TAGS.get(tag, ()):
            self.open = self.open.parent
        self.open.content.append(Element(tag, attributes, self.open))
        if tag not in VOID_TAGS:
            self.open = self.open.content[-1]

    def handle_endtag(self, tag):
        element = self.open
        while element and element.tag != tag:
            is_layout = element.tag == "table" or (
                element.tag == "div" and element.classes
            )
            if tag in INLINE_TAGS and is_layout:
                return
            element = element.parent
        self.open = element.parent if element else self.open

    def handle_data(self, data):
        self.open.content.append(data)


def parse_pages(pages, url_part=""):
    """Yield each successful fetch whose URL contains `url_part` with its DOM root, oldest first."""
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["fetch_id"])):
        if (
            page["http_status"] == 200
            and page["html"] is not None
            and url_part in page["url"]
        ):
            builder = TreeBuilder()
            builder.feed(page["html"])
            builder.close()
            for script in builder.root.find_all("script"):
                script.parent.content.remove(script)
            yield page, builder.root


def siblings_after_label(labels):
    return labels[0].later_siblings if labels else []


def divs_after_label(card, label):
    return [
        sibling
        for sibling in siblings_after_label(card.find_all("div", saying=label))
        if sibling.tag == "div"
    ]


def value(*candidates):
    return next(
        (
            matches[0].text.strip()
            for matches in candidates
            if matches and matches[0].text
        ),
        None,
    )


def split_unclosed_elements(elements):
    """Truncate each unclosed element in place where the next begins, and return the elements."""
    for outer, inner in pairwise(elements):
        if inner in outer.find_all():
            node = inner
            while node is not outer:
                del node.parent.content[
                    node.parent.content.index(node) + (node is not inner) :
                ]
                node = node.parent
    return elements


def cards(pages):
    for page, root in parse_pages(pages):
        card_divs = root.find_all(
            "div", "search-registry-entry-block box-shadow-search-input"
        )
        for position, card in enumerate(split_unclosed_elements(card_divs), 1):
            number_divs = card.find_all("div", "registry-entry__header-mid__number")
            links = [
                a
                for div in number_divs[:1]
                for a in div.find_all("a")
                if "href" in a.attributes
            ]
            header = (
                value(card.find_all("div", "registry-entry__header-top__title")) or ""
            )
            law = next(iter(re.findall("[0-9]+-ФЗ", header)), None)
            fields = {
                "reg_number": value(number_divs),
                "stage": value(
                    card.find_all("div", "registry-entry__header-mid__title")
                ),
                "price": value(card.find_all("div", "price-block__value")),
                "date_placed": value(divs_after_label(card, "Размещено")),
                "date_end": value(divs_after_label(card, "Окончание подачи заявок")),
                "law": law,
                "method_extended": law
                and header.replace(law, "").replace("\n", "").strip(),
                "detail_url": links and HOST + links[0].attributes["href"],
            }
            normalized = {name: text or None for name, text in fields.items()}
            yield {"fetch_id": page["fetch_id"], "card_pos": position, **normalized}


def extract_details(root, layout):
    def find_after_span(label):
        return siblings_after_label(root.find_all("span", saying=label))

    def find_after_div(label, classes=""):
        return siblings_after_label(root.find_all("div", classes, label))

    def keep_if_223(elements):
        return elements if layout == "223" else []

    headers = root.find_all("div", "registry-entry__header-top__title")
    header = value(
        keep_if_223([element for element in headers if len(element.classes) == 1])
    )
    method = value(root.find_all("span", "cardMainInfo__title distancedText ml-1"))
    bodies = root.find_all(classes="sectionMainInfo__body")
    return {
        "law_and_method": header,
        "method_name": method if header is None else None,
        "description": value(
            find_after_span("Объект закупки"),
            find_after_div("Объект закупки"),
            root.find_all("div", "registry-entry__body-value"),
        ),
        "customer": value(
            find_after_span("Организация, осуществляющая размещение"),
            siblings_after_label(
                [
                    label
                    for body in bodies
                    for label in body.find_all("span", saying="Заказчик")
                ]
            ),
            find_after_div("Заказчик", "registry-entry__body-title"),
        ),
        "platform": value(
            find_after_span("Наименование электронной"),
            keep_if_223(find_after_div("Наименование электронной")),
        ),
        "platform_url": value(
            find_after_span("Адрес электронной площадки"),
            keep_if_223(find_after_div("Адрес электронной")),
        ),
    }


def terms(root):
    def find_after_span(label):
        return siblings_after_label(root.find_all("span", saying=label))

    date_candidates = []
    for label in (
        "Дата подведения итогов",
        "Дата начала исполнения контракта",
        "Дата и время проведения закрытого аукциона",
        "Дата и время окончания подачи котировочных заявок",
    ):
        date_candidates += [
            find_after_span(label),
            siblings_after_label(root.find_all("div", "common-text__title", label)),
        ]
    return {
        "deadline": value(
            find_after_span("Срок исполнения контракта"),
            find_after_span("Сроки поставки товара"),
        ),
        "date_summing_up": value(*date_candidates),
        "contract_enforcement": value(find_after_span("Размер обеспечения исполнения")),
    }


def labelled_values(root):
    candidates = root.find_all("span", "section__title") + root.find_all(
        "div", "common-text__title"
    )
    labels = [
        label
        for label in root.find_all()
        if label in candidates and label.later_siblings
    ]
    for position, label in enumerate(labels, 1):
        yield {
            "pair_pos": position,
            "label_text": label.text.strip() or None,
            "value_text": label.later_siblings[0].text.strip() or None,
        }


def _find_blocks(root, phrase):
    blocks = []
    for heading in root.find_all("h2 div", saying=phrase):
        divs = [sibling for sibling in heading.later_siblings if sibling.tag == "div"][
            :2
        ]
        label_seen = False
        for element in (node for div in divs for node in [div, *div.find_all()]):
            if label_seen and element.tag == "div" and "attachment" in element.classes:
                blocks.append(element)
            label_seen = label_seen or element.says("Прикрепленные файлы")
    return [element for element in root.find_all("div") if element in blocks]


def links(root):
    headings = (
        "Извещение, изменения о проведении",
        "Извещение",
        "Документация, изменение документации",
        "Документация по закупке",
    )
    attachments = []
    for block in split_unclosed_elements(
        next(filter(None, (_find_blocks(root, heading) for heading in headings)), [])
    ):
        span_links = [
            a for span in block.find_all("span")[1:2] for a in span.find_all("a")[1:2]
        ]
        titled_links = [
            a for a in block.find_all("a") if {"href", "title"} <= a.attributes.keys()
        ]
        if span_links:
            attachments.append(
                (span_links[0].text, HOST + span_links[0].attributes["href"])
            )
        elif titled_links:
            attachments.append(
                (
                    titled_links[0].attributes["title"],
                    titled_links[0].attributes["href"],
                )
            )
    for position, (title, url) in enumerate(attachments, 1):
        yield {
            "link_pos": position,
            "title": title.replace("\r\n", "").strip(),
            "url": url,
        }


def page_records(pages):
    latest_by_url = {page["url"]: root for page, root in parse_pages(pages)}
    for card in cards(pages):
        root = (
            latest_by_url.get(card["detail_url"])
            if card["law"] in ("44-ФЗ", "223-ФЗ")
            else None
        )
        page, layout = root or Element(), (card["law"] or "").removesuffix("-ФЗ")
        yield {
            **card,
            "has_detail": root is not None,
            **extract_details(page, layout),
            **terms(page),
        }
