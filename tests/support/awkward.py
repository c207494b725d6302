"""Generate random tables of edge-case values. All data, including corruption, is synthetic.

Keys are skewed: a third of each table shares one registration number, URL or customer.
Timestamps have ties, and feeds contain duplicate rows.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tenderlake.sources import schemas
from tests.support.files import DosName, make_docx, make_rar, make_rtf, make_zip

BIDDING = "Подача заявок"
REVIEW = "Работа комиссии"
AUCTION = "Электронный аукцион"
QUOTES = "Запрос котировок"
CONTEST = "Открытый конкурс"


def _table(table, *rows):
    return table, [dict(zip(table.columns, row)) for row in rows]


DIMENSIONS = [
    _table(schemas.LAWS, (2, "223-ФЗ"), (1, "44-ФЗ")),
    _table(
        schemas.STAGES,
        (5, REVIEW),
        (1, BIDDING),
        (2, "Закупка завершена"),
        (3, "Закупка отменена"),
    ),
    _table(
        schemas.METHODS,
        *((3, "конкурс", CONTEST), (1, "аукцион", AUCTION), (2, "котиров", QUOTES)),
        *((4, "Прочие", "Прочие"), (0, " ", None), (6, None, "Прочие")),
    ),
    _table(
        schemas.METHOD_CODES,
        *(
            ("AU", "44-ФЗ", AUCTION),
            ("MIX", "44-ФЗ", AUCTION),
            ("MIX", "44-ФЗ", CONTEST),
        ),
        ("MIX", "223-ФЗ", QUOTES),
    ),
]

STORED_NUMBERS = [f"{number:019d}" for number in range(1, 150)] + ["9" * 19]
UNSEEN_NUMBERS = [f"7{number:010d}" for number in range(60)]
LAWS = ["44-ФЗ"] * 9 + ["223-ФЗ"] * 5 + [" 44-ФЗ\n", "94-ФЗ", "", None]
STAGES = [BIDDING] * 7 + [f"\n {REVIEW}\xa0", "Закупка завершена", "Закупка отменена"]
STAGES += [" Определение поставщика завершено", "Определение поставщика отменено"]
STAGES += ["ПОДАЧА ЗАЯВОК", "\N{EM SPACE}", None]
BAD_DATES = [
    "31.02.2024",
    "29.02.1500",
    "1.1.24",
    "01.01.0000",
    "5.3.2024 10:00",
    " ",
    None,
]
PRICES = [
    "1\xa0234,5 ₽",
    "1 234,50",
    "до 300000",
    "2,005",
    "3.",
    ",5",
    "0,00 ₽",
    "7 000 000",
] * 2
PRICES += ["1.234,56", "9" * 19, "Цена не задана.", "\n", None]
METHODS = [AUCTION, " запрос  КОТИРОВОК ", "Конкурс или аукцион", "Прочие"] * 2 + [
    "Иной",
    "",
    None,
]
HEADERS = [None] * 8 + [
    "223-ФЗ\n Запрос \xa0котировок",
    "223-ФЗ",
    "Прочие способы",
    " ",
]
NAMES = [
    "Разработка сайта",
    "разработка  САЙТА!",
    "Развитие мобильных приложений",
    "Поставка мёда",
]
NAMES += [
    "Веб-сайт и мобильное приложение",
    "Поставка меда в 2024 году",
    " Ремонт\xa0",
    "—",
    "",
    None,
]
CUSTOMERS = [
    'МБУ "Лицей № 1"',
    "мбу «лицей 1»",
    "Лицей 1",
    "ГУП Ёлка",
    "гуп елка",
    "?",
    "",
    None,
]
PLATFORMS = ["Площадка А", " площадка а ", "Площадка Б", " ", None]
PLATFORM_URLS = [
    "https://www.A.example/x",
    " a.example",
    "www.http://b",
    "http://",
    "",
    None,
]
DEADLINES = [
    "до 31.12.2024",
    "1.3.2024",
    "30 дней",
    "этап 2: 31.02.2025",
    "1.2.3",
    "9" * 12,
]
DEADLINES += ["по заявкам", "", None]
RESULT_DATES = [
    "15.03.2024",
    " 15.03.2024\n",
    "15.03.2024 10:00",
    "32.03.2024",
    "позже",
    "",
    None,
]
SECURITIES = [
    "5 %",
    "0,5\xa0%",
    "10,00005 %",
    "50 000,00 ₽ (5  %)",
    "50\xa0000 ₽",
    "50 000 ₽",
]
SECURITIES += ["1,23 ₽", "1.5", "123456789 %", "9" * 20, "не требуется", "", None]
CODES = [
    ["62.01.11"],
    ["62.01.11"],
    [None, "62.02", "62.01", "62.01.2"],
    ["62.0"],
    ["41.20", "62.09"],
]
CODES += [["41.20.1"], ["41.20.1"], [""], [None], [], None]
TITLES = [
    "ТЗ №1 (ред).pdf",
    " ТЗ №1 (ред).pdf\r\n",
    "a/b.doc",
    "b.doc",
    "B.DOC",
    "b.docx",
    "c.doc",
]
TITLES += [
    "x.zip",
    "y.ZIP",
    "z.rar",
    "zip",
    "n.txt",
    "d/..",
    "(№)",
    "я" * 130 + ".zip",
    " ",
    None,
]

INNER_ZIP = make_zip(
    ("deep.rar", make_rar(("end.txt", b"end"))), ("bad.ZIP", b"junk"), ("zip", b"")
)
STORED_ZIP = make_zip(
    ("ok.txt", b"fine"), ("crc.txt", b"intact"), ("lost", b""), compression=0
)
PAYLOADS = {
    "zip": [
        make_zip(
            ("dir/", b""),
            (DosName("dir/ТЗ 1.doc"), make_rtf("Смета")),
            ("café.pdf", b"%" * 200),
        ),
        make_zip(
            ("../b.doc", make_rtf("Сайт")),
            ("e/b.doc", b"other"),
            ("in.zip", INNER_ZIP),
            ("..", b""),
        ),
        STORED_ZIP.replace(b"intact", b"broken"),
        STORED_ZIP[:60],
        make_zip(),
    ],
    "rar": [
        make_rar(
            ("Папка", b"", 0xE0), ("Папка\\ТЗ 2.txt", b"text"), ("in.zip", INNER_ZIP)
        ),
        make_rar(("n.txt", b"first"), ("secret", b"x", 4), ("lost", b"y")),
        make_rar(("n.txt", b"first"), ("cut.pdf", b"x" * 90))[:-50],
        make_rar(),
    ],
    "doc": [make_rtf("Смета", "Разработка <сайта> & Co"), b"\xd0\xcf\x11\xe0 binary"],
    "docx": [
        make_docx("", "Сайта разработка", "сайт"),
        make_docx("Мобильные приложения"),
    ],
    "txt": [
        "нет\n\nвеб-сайты\r\n".encode(),
        "Разработка\nразработки сайтов".encode("cp1251"),
    ],
    "pdf": [b"%PDF" * 30, b"%PDF"],
}


class DataGenerator(random.Random):
    def hot(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def moment(self):
        start = datetime(2024, 3, 24, tzinfo=timezone.utc)
        return start + timedelta(
            hours=4 * self.randrange(48), microseconds=self.choice([0, 0, -1])
        )

    def day(self):
        days = [
            date(2023, 3, 30),
            date(2023, 3, 31),
            date(2023, 12, 31),
            date(2024, 1, 31),
            None,
        ]
        return self.choice(
            days + [date(2024, 2, 1), date(2024, 3, self.randint(22, 31))] * 3
        )

    def date_text(self):
        day = self.day()
        return f" {day.day}.{day:%m.%Y}" if day else self.choice(BAD_DATES)

    def raw_number(self, numbers):
        number = self.hot(numbers)
        return self.choice(
            [number, f"№ {number}", f"№\xa0{number} (ред. 2)"] * 6 + ["б/н", None]
        )

    def rows(self, table, count, repeat=False, **columns):
        """Return the table and shuffled rows with ids from 1. Each column is a list of choices or a callable."""

        def generate_value(source):
            return source() if callable(source) else self.choice(source)

        rows = [
            {
                table.key[0]: key,
                **{name: generate_value(source) for name, source in columns.items()},
            }
            for key in range(1, count + 1)
        ]
        if repeat:
            rows += self.choices(rows, k=count // 10) + rows[:1] * 20
        return table, self.sample(rows, len(rows))

    def tag(self, name, classes, content):
        """Render an HTML element with randomized syntax, sometimes omitting it or its end tag."""
        if content is None or self.random() < 0.04:
            return ""
        classes = " ".join(self.sample(classes.split(), len(classes.split())))
        start_tag = self.choice(
            [f'<{name} class="{classes}">'] * 4
            + [f"<{name.upper()} id=a title='x > y' CLASS = 'extra\n{classes} more'>"]
            + [f'<{name} data-class="attachment" class="{classes} ">']
        )
        return start_tag + content + ("" if self.random() < 0.02 else f"</{name}>")

    def marked_up(self, values):
        text = (
            (self.choice(values) or "").replace("\xa0", "&nbsp;").replace('"', "&quot;")
        )
        wrappers = ["{}"] * 5 + [
            "<span><span></span>{}</span>",
            "<br/>{}<!-- <div> -->",
            "<a>{}",
            "\n{} ",
        ]
        return self.choice(wrappers).format(text.replace("₽", "&#x20BD;"))

    def pair(self, name, classes, label, values):
        label = self.choice(["{}"] * 12 + ["<i>*</i> {}:", "<b>{}</b>"]).format(label)
        separator = self.choice(
            ["", "\n", " 1 < 2 ", "<script>'<b>'</script>"] * 4 + ["<br>"]
        )
        value = self.tag(
            self.choice([name] * 5 + ["p"]), "value", self.marked_up(values)
        )
        return f"<section>{self.tag(name, classes, label)}{separator}{value}</section>"

    def card(self):
        number = self.hot(UNSEEN_NUMBERS[:25] + STORED_NUMBERS[:25])
        layout = self.choice(["44", "44", "223"])
        href = self.choice(
            [f"/notice{layout}/common-info.html?n={number}&amp;v=1"] * 15 + ["/news"]
        )
        header = self.choice([f"{layout}-ФЗ"] * 9 + ["223-ФЗ", "94-ФЗ", "ФЗ"])
        parts = [
            self.tag(
                "div",
                "col registry-entry__header-top__title",
                f"{header}\n {self.choice(METHODS)}",
            ),
            self.tag(
                "div",
                "registry-entry__header-mid__number",
                f'<a name=top></a><a href="{href}">№ {number[:5]}<span>{number[5:]}</span></a>',
            ),
            self.tag(
                "div", "registry-entry__header-mid__title", self.marked_up(STAGES)
            ),
            self.tag("div", "price-block__value", self.marked_up(PRICES)),
            self.tag("div", "price-block__value-note", "без НДС"),
            self.pair("div", "title", "Размещено", [self.date_text()]),
            self.pair("div", "title", "Окончание подачи заявок", [self.date_text()]),
        ]
        return self.tag(
            "div", "search-registry-entry-block box-shadow-search-input", "".join(parts)
        )

    def detail(self):
        labels = {
            "Объект закупки": NAMES,
            "Организация, осуществляющая размещение": CUSTOMERS,
            "Заказчик": CUSTOMERS,
            "Наименование электронной площадки": PLATFORMS,
            "Адрес электронной площадки": PLATFORM_URLS,
            "Срок исполнения контракта": DEADLINES,
            "Сроки поставки товара": DEADLINES,
            "Дата подведения итогов": RESULT_DATES,
            "Дата начала исполнения контракта": RESULT_DATES,
            "Размер обеспечения исполнения контракта": SECURITIES,
        }
        styles = [("span", "section__title")] * 3 + [("div", "common-text__title")]
        styles.append(("div", "registry-entry__body-title"))
        parts = [
            self.pair(*self.choice(styles), *field)
            for field in self.choices([*labels.items()], k=12)
        ]
        parts += [
            self.tag(
                "div",
                "sectionMainInfo__body",
                self.pair("span", "x", "Заказчик", CUSTOMERS),
            ),
            self.tag(
                "span", "cardMainInfo__title distancedText ml-1", self.choice(METHODS)
            ),
            self.tag("div", "registry-entry__header-top__title", self.choice(HEADERS)),
            self.tag(
                "div",
                "registry-entry__body-value",
                "A &amp;lt; B&apos;s &lt;i&gt; <> &x;",
            ),
        ]
        return "".join(self.sample(parts, len(parts)))

    def link(self):
        title = self.choice(TITLES)
        ext = (title or "").lower().split(".")[-1]
        ext = (
            ext
            if ext in PAYLOADS and self.random() < 0.9
            else self.choice(list(PAYLOADS))
        )
        return title, self.hot(["/zip/0", *[f"/{ext}/{index}" for index in range(14)]])

    def file_section(self):
        def render_attachment(title, href):
            url = f"https://portal.example{href}"
            styles = [
                f'<span><img src=i></span><span><a href="/s"></a><a href={href}>{title}</a></span>',
                f"<div><a href=/s></a><a title='{title}' href='{url}'>↓</a></div>",
            ]
            return self.tag(
                "div", "attachment", self.choice(styles * 4 + ["<span>Отозван</span>"])
            )

        headings = [
            "Извещение",
            "Извещение, изменения о проведении",
            "Документация по закупке",
            "Акты",
        ]
        heading = self.tag(self.choice(["h2", "div"]), "title", self.choice(headings))
        preamble = self.choice(
            ["", "<hr><p>текст</p>", "<div>Извещение</div>", "<div></div><div></div>"]
        )
        label = self.tag("div", "label", "Прикрепленные файлы")
        attachments = "".join(
            render_attachment(*self.link()) for _ in range(self.randrange(5))
        )
        decoy = render_attachment("early", "/")
        return f"<section>{heading}{preamble}<div>{decoy}{label}{attachments}</div></section>"

    def page(self):
        number = self.hot(UNSEEN_NUMBERS[:25])
        url_template = (
            f"/notice{self.choice(['44', '44', '223'])}/%s.html?n={number}&v=1"
        )
        url, render, count = self.choice(
            [("/search/results.html", self.card, self.randrange(9))] * 3
            + [(url_template % "common-info", self.detail, 1)] * 8
            + [(url_template % "documents", self.file_section, 3)] * 5
            + [("/news", self.detail, 1), (url_template % "common-info", str, 0)]
        )
        decoy = self.tag("div", "price-block__value", "1")
        html = f"<!DOCTYPE html><body><script>'{decoy}'</script>"
        html += (
            "".join(render() for _ in range(count))
            + "<table><tr><td>1<td>2</table></body>"
        )
        if self.random() < 0.1:
            html = html[: html.find("</", self.randrange(len(html) - 8))]
        status = self.choice([200] * 12 + [429, 503, 404, None])
        return {
            "url": f"https://portal.example{url}",
            "http_status": status,
            "html": status and html,
        }

    def download(self):
        ext = self.choice(list(PAYLOADS))
        url = self.hot(["/zip/0", *[f"/{ext}/{index}" for index in range(13)]])
        payload = self.choice(
            PAYLOADS[url.split("/")[1]] * 6 + [b"", b"<html>busy</html>", None]
        )
        status = self.choice([200] * 8 + [503, None])
        return {
            "url": f"https://portal.example{url}",
            "http_status": status,
            "payload": payload,
        }


def _make_searches(gen):
    texts = [
        "сайт",
        "Сайта разработка",
        "мёда в",
        "в",
        "веб-сайты",
        f" {STORED_NUMBERS[0]}\n",
        "2024",
        "?",
    ]
    return gen.rows(
        schemas.SEARCHES,
        60,
        search_text=[*texts, UNSEEN_NUMBERS[0], None, None],
        law_names=[
            None,
            None,
            [],
            [""],
            [None],
            ["44-ФЗ", "44-ФЗ"],
            ["223-ФЗ", ""],
            ["77-ФЗ"],
        ],
        stage_names=[None] * 6
        + [[BIDDING], ["Определение поставщика отменено", REVIEW], ["Пауза"]],
        method_families=[None] * 4
        + [[AUCTION], [QUOTES, CONTEST], [AUCTION, QUOTES, CONTEST], ["?"]],
        min_price=[None] * 4 + [Decimal("1234.50")],
        max_price=[None] * 5 + [Decimal("1234.50"), Decimal(3)],
        placed_from=[None, date(2023, 3, 31), date(2024, 2, 1)],
        closes_from=[None, None, date(2024, 1, 31)],
        it_only=[None, False, False, True],
    )


def _make_tenders(gen):
    prices = [
        "1234.50",
        "1234.51",
        "1000",
        "24690",
        "61.72",
        "0",
        "-5",
        "123456789012345678.91",
    ]
    return gen.rows(
        schemas.TENDERS,
        500,
        reg_number=lambda: gen.hot(STORED_NUMBERS),
        tender_name=lambda: gen.hot([*NAMES, STORED_NUMBERS[0]]),
        customer_name=lambda: gen.hot(CUSTOMERS),
        platform_name=PLATFORMS,
        platform_url=PLATFORM_URLS,
        price=[*map(Decimal, prices), None],
        placement_date=gen.day,
        end_date=gen.day,
        law_id=[1, 1, 1, 2, 9, None],
        stage_id=[1, 1, 5, 2, 3, 3, 9, None],
        method_id=[0, 1, 2, 3, 4, 9, None],
        security_pct=[Decimal("0.0001"), Decimal(100), Decimal("100.0001"), None],
        deadline_days=[-1, 0, 30, None],
        method_code=["AU", "MIX", "", None, None],
        okpd2_codes=CODES,
        updated_at=lambda: gen.choice([gen.moment(), None]),
        stage_observed_at=lambda: gen.choice([gen.moment(), None]),
    )


def _make_records(gen):
    return gen.rows(
        schemas.RAW_TENDERS,
        900,
        repeat=True,
        fetched_at=gen.moment,
        reg_number=lambda: gen.raw_number(UNSEEN_NUMBERS + STORED_NUMBERS[:60]),
        date_placed=gen.date_text,
        date_end=gen.date_text,
        price=PRICES,
        stage=STAGES,
        law=LAWS,
        law_and_method=HEADERS,
        method_name=METHODS,
        method_extended=METHODS,
        description=NAMES,
        customer=CUSTOMERS,
        platform=PLATFORMS,
        platform_url=PLATFORM_URLS,
        deadline=DEADLINES,
        date_summing_up=RESULT_DATES,
        contract_enforcement=SECURITIES,
        attached_files=[
            None,
            [],
            [None, [], [None, ""]],
            [["b.doc"], None, ["x.zip", " ", "b.doc"]],
        ],
        method_code=["AU", "MIX", None],
        okpd2_codes=CODES,
    )


def make_edge_case_tables(seed):
    gen = DataGenerator(seed)
    pages = gen.rows(schemas.PAGES, 350, fetched_at=gen.moment)
    downloads = gen.rows(schemas.DOWNLOADS, 300, fetched_at=gen.moment)
    links = gen.rows(
        schemas.LINKS,
        500,
        repeat=True,
        reg_number=lambda: gen.raw_number(STORED_NUMBERS[1:90] + UNSEEN_NUMBERS[:5]),
        link_pos=[1, 2, 3, 4],
    )
    for page in pages[1]:
        page.update(gen.page())
    for download in downloads[1]:
        download.update(gen.download())
    for link in links[1]:
        title, href = gen.link()
        link.update(
            title=title, url=gen.choice([f"https://portal.example{href}"] * 20 + [None])
        )
    tenders = _make_tenders(gen)
    for tender in tenders[1][:8]:
        tender.update(tender_name="Сопровождение базы данных", okpd2_codes=["62.02"])
    documents = gen.rows(
        schemas.DOCUMENTS,
        120,
        tender_id=lambda: gen.hot(range(1, 520)),
        title=[title for title in TITLES if title] + ["B.DOCx", "ТЗ_1_ред.pdf", ""],
        doc_path=[f"docs/{STORED_NUMBERS[0]}/b.doc", "elsewhere"],
    )
    observations = gen.rows(
        schemas.OBSERVATIONS,
        1500,
        repeat=True,
        fetched_at=gen.moment,
        reg_number=lambda: gen.raw_number(STORED_NUMBERS[:100] + UNSEEN_NUMBERS[:5]),
        law=LAWS,
        date_placed=gen.date_text,
        stage=STAGES,
    )
    feeds = [pages, downloads, links, observations, _make_records(gen)]
    return [*DIMENSIONS, *feeds, tenders, documents, _make_searches(gen)]
