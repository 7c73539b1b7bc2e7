"""Small tables sampled from a few edge-case values to cover combinations of nulls, ties and duplicates.

All names, addresses, pages and malformed files here are synthetic test data.
"""

import csv
import io
import json
import random

from tests.support import markup
from tests.support.plain_listings import lookup_url
from tests.support.tables import timestamp_at
from venuemill.schemas import (
    BUSINESS_COLUMNS,
    CLEANED_COLUMNS,
    LISTING_COLUMNS,
    OPTION_COLUMNS,
)
from venuemill.sources.formats import display_name

MISSING_VALUES = [None, "", " \xa0", "Not available"]
NAMES = [
    "Ash",
    "Ash",
    "Ash",
    "ASH",
    " Ash",
    "Ahs",
    "Café Ñ 食堂🍽",
    "Cafe N 食堂",
    "NA",
    "007",
    'Al\'s "No. 9", Etc.',
]
ADDRESSES = [
    "1 Elm St, Troy, NY 12180",
    "1 Elm St, Troy, New York 12180",
    "1 Elm St, NY 12180",
    "1 Elm  St,\nTroy, NY 12180-0001",
    "2 Oak St, Utica, NY 13501",
    "2 Oak St, Rome, NY 13501",
    "3 Oak St, NY 13501",
    "12 & 14b Ohio Ave, Suite 2, Boston, MA 02139",
    "4 K St, D.C. 20001",
    "5 Hill Rd, Charleston, West Virginia 25301",
    "6 Hill Rd, wv 25301",
    "12345 Main St",
    "7 Ohioña Way, TX",
    " , ,",
]
ARTICLES = [f"https://guide.example/troy/maps/{number}" for number in range(14)]
MAP_LINKS = [f"https://maps.example/place/{number}" for number in range(12)]
URLS = [
    None,
    "",
    "#map",
    "mailto:a@b.example",
    "//cdn.example/x",
    "HTTP://WWW.Menu.example:80/a",
    "http://menu.example",
]
OPTIONS = [
    *MISSING_VALUES,
    "patio",
    "patio, bar",
    " patio ,  Patio, , patio, Not available",
    "beer,cider, mead",
    "bar, wifi",
]
POINTS = [
    (42.7, -73.69),
    (42.7, -73.69),
    (42.71, -73.69),
    (0.0, 179.9995),
    (0.0, -180.0),
    (89.9995, 10.0),
    (10.0, 10.0),
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def any(self, *values):
        return self.random.choice(values)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def moment(self):
        return timestamp_at(
            self.any(-2000, 0, 0, 4.99999, 5, 1439.99999, 1440, 1440.00001, 20000)
        )

    def link(self) -> dict | None:
        article_url = self.any(*ARTICLES)
        url = self.any(
            self.any(*URLS),
            self.any(*URLS),
            article_url + "#top",
            article_url.removeprefix("https://guide.example"),
        )
        return self.any(
            None, *[{"text": self.any(None, "menu", 'it\'s "new"\n\\'), "url": url}] * 6
        )

    def listing(self) -> dict:
        return {
            "restaurant_name": self.any(*NAMES * 2, *MISSING_VALUES, "Name Not Found"),
            "address": self.any(*ADDRESSES * 2, *MISSING_VALUES, "Address Not Found"),
            "restaurant_description": self.any(
                *MISSING_VALUES,
                "Pizza\r\nand  pasta ",
                '#1 "tacos", \\ salsa\r',
                "null",
            ),
            "phone": self.any(
                *MISSING_VALUES,
                "Phone Not Found",
                "Phone  Not Found",
                "(518) 555-0100",
                "518.555.0101",
            ),
            "website": self.any(
                *MISSING_VALUES,
                "Website Not Found",
                "https://www.ash.example/",
                "http://ash.example",
            ),
            "google_maps_link": self.any(
                self.any(*MAP_LINKS),
                *MISSING_VALUES,
                *["Google Maps Link Not Found"] * 2,
            ),
            "embedded_links": self.any(None, [], [], self.some(self.link, 2)),
            "venue_id": self.any(
                *MISSING_VALUES, "Venue ID Not Found", str(self.random.randrange(60))
            ),
        }

    def cleaned(self) -> dict:
        return self.listing() | {
            "cleaned_address": self.any(
                *["1 Elm St"] * 9,
                "1  ELM St",
                "2 Oak St",
                "3 Oak St",
                "🍽 St",
                "Ａ St",
                *MISSING_VALUES,
            ),
            "city": self.any(
                *["Troy"] * 5, "TROY", "Suite 2", "NY", None, None, "", "", "", " "
            ),
            "state": self.any("NY", "NY", "NY", "MA", "ZZ", "ny", None, ""),
            "zip": self.any(
                *["12180"] * 5,
                "12180-0001",
                "02139",
                "2139",
                "2139.0",
                " 12180\n",
                "0",
                "12345-12",
                None,
                "",
            ),
        }

    def enhanced(self) -> dict:
        lat, lon = self.any(*POINTS)
        jitter = self.any(0, self.random.random() * 0.004, self.random.random() * 0.004)
        return self.cleaned() | {
            "star_rating": self.any(
                *["4.5"] * 6, "4", "5.0", "4,5", "12.5", "0.5", "4.5\n", *MISSING_VALUES
            ),
            "number_of_reviews": self.any(
                "512",
                "512",
                "512.0",
                "1,512",
                "1.2K",
                "0",
                "49",
                "1" * 13,
                *MISSING_VALUES,
            ),
            "restaurant_category": self.any(*["Diner"] * 6, "Deli", *MISSING_VALUES),
            "price_range": self.any(
                *["$"] * 6, "$$$$", "$$$$$", "$10–30", "€€", *MISSING_VALUES
            ),
            "latitude": self.any(*[f"{lat - jitter:.7f}"] * 12, "91", "1e1", None),
            "longitude": self.any(*[str(lon)] * 12, "-180.5", "NaN"),
            **{
                name: self.any(None, self.any(*OPTIONS))
                for name in (*OPTION_COLUMNS, "doesnt_offer")
            },
        }

    def card(self) -> str:
        valid_contacts = [
            markup.render_contact(
                "/s.svg#icon-phone",
                '<div class="c-mapstack__phone-url"><a> 555-0100\xa0</a></div>',
            ),
            markup.render_contact(
                "#icon-phone#icon-world",
                '<div class="c-mapstack__phone-url"><a href=x></a></div>',
            ),
            markup.render_contact(
                "#icon-world", "<a href='http://ash.example/?a=1&amp;b=2'>Site</a>"
            ),
            markup.render_contact("#icon-world", "<a href>Site</a>"),
            markup.render_contact("#icon-clock", "Open late"),
        ]
        malformed_contacts = [
            '<div class="info"><svg></svg></div>',
            markup.render_contact("#icon-phone", "<a>1</a>"),
            markup.render_contact("#icon-world", "<a>"),
        ]
        return markup.card(
            self.any(
                *NAMES,
                *[f"Card {self.random.randrange(12)}"] * 8,
                "",
                None,
                "Name Not Found",
            ),
            self.any(*ADDRESSES, *ADDRESSES[:3] * 3, "", None),
            link=self.any(
                *[f'href="{link}"' for link in MAP_LINKS], 'href=""', "name=x"
            ),
            prose=self.any(
                None,
                "",
                "<P> One <a href='/a'> x </a><p>two &amp; <a>three</a>",
                "<p>a<!--<p>b--></p> <a>c</a>",
            ),
            contacts="".join(
                self.some(lambda: self.any(*valid_contacts * 8, *malformed_contacts), 3)
            ),
            venue_id=self.any(None, "", "17"),
        )

    def article(self) -> str | None:
        cards = "<script>'<section class=c-mapstack__card>'</script>" + "".join(
            self.some(self.card, 7)
        )
        return self.any(
            *[cards] * 6,
            cards[: cards.rfind(">", 0, len(cards) // 2) + 1],
            "<h1>Please wait</h1>",
            None,
        )

    def archive(self) -> str | None:
        hrefs = self.some(
            lambda: self.any(
                *ARTICLES[:9], "/troy/maps/3", "HTTP://x.example", "", "/a?b=1&amp;c=2"
            ),
            3,
        )
        malformed_entry = self.any(
            "",
            "<DIV CLASS='x c-compact-river__entry'><a>no href</a><a href=/b></a></DIV>",
        )
        return self.any(
            *[malformed_entry + markup.archive(self.any(*ARTICLES[:9]), *hrefs)] * 9,
            malformed_entry,
            None,
        )

    def option(self) -> str:
        label = self.any(
            "Has bar",
            " Serves  beer,\xa0cider",
            "No wifi",
            " No dogs",
            "Doesn't Has x",
            "NOT Available now",
            "",
        )
        classes = self.any(
            "iNvpkb", "iNvpkb", "Rz1y8b", "Rz1y8b", "iNvpkb XJynsc", "Rz1y8b xwmQCjex"
        )
        labelled_option = markup.option(
            label,
            classes,
            self.any("", "", "", "<span></span>", '<span class="OazX1c"></span>'),
        )
        return self.any(
            *[labelled_option] * 6, '<div class="iNvpkb"><span>More</span></div>'
        )

    def place(self) -> str | None:
        titles = (
            "Parking",
            "Parking",
            " Service\noptions ",
            "From the business",
            "parking",
            "Star Rating",
            "",
            None,
        )
        sections = self.some(
            lambda: markup.render_section(
                self.any(*titles), *self.some(self.option, 4)
            ),
            5,
        )
        header_elements = (
            '<div class="F7nice">3.9</div>',
            '<button class="DkEaL" jsaction="x.category"> Bar &amp;\ngrill</button>',
            '<button class="DkEaL" jsaction="share">Share</button>',
            '<span aria-label="Price: 2"> $$ </span>',
            '<span aria-label="price">no</span>',
        )
        header = "".join(self.some(lambda: self.any(*header_elements), 4))
        page = markup.place(
            self.any("<b>4.5</b>(1,234)", "4,5 (12)", "No reviews"),
            *sections,
            header=header,
        )
        return self.any(page, page, page, page.replace("region", "main"), None)

    def csv_text(self) -> str | None:
        columns = self.any(
            *[LISTING_COLUMNS] * 5,
            ("address", "restaurant_name"),
            ("address",),
            (*LISTING_COLUMNS, "stars"),
        )
        header = [display_name(name) for name in columns]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.any("\n", "\r\n"),
            quoting=self.any(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
        )
        writer.writerow(header)
        for listing in self.some(self.listing, 12):
            links = repr(
                [{"text": self.any("it's", "\"'\\\n\xa0\U000e0001\u2028🍽"), "url": ""}]
                * self.any(0, 1, 2)
            )
            fields = [
                (
                    listing | {"embedded_links": self.any(links, links, links[:-1], "")}
                ).get(name)
                for name in columns
            ]
            writer.writerow(
                self.any(*[fields] * 9, fields[1:], [*fields, "x"], header, [])
            )
        content = buffer.getvalue()
        return self.any(
            *[content] * 4,
            "\ufeff\n" + content,
            content + 'x,"torn\nhere',
            content.rstrip(),
            "\r\n",
            None,
        )

    def stage_text(self) -> str | None:
        partial_columns = (*CLEANED_COLUMNS[::-1], "star_rating")
        columns = self.any(
            *[BUSINESS_COLUMNS, CLEANED_COLUMNS, partial_columns] * 3,
            LISTING_COLUMNS,
            (*CLEANED_COLUMNS, "zip"),
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer)
        writer.writerow(map(display_name, columns))
        for row in self.some(self.enhanced, 12):
            valid_links = (
                repr([{"text": "it's", "url": "/a"}]),
                json.dumps([{"url": "é\n", "text": None}, {}]),
                "[]",
                "",
            )
            malformed_links = (
                '[{"text": 1}]',
                '[{"href": "/a"}]',
                "[null]",
                '[{"text": "a"',
                "see menu",
                "null",
            )
            fields = [
                (
                    row
                    | {"embedded_links": self.any(*valid_links * 3, *malformed_links)}
                )[name]
                for name in columns
            ]
            writer.writerow(self.any(*[fields] * 9, fields[1:]))
        return self.any(*[buffer.getvalue()] * 9, None)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    gen = _EdgeCaseGenerator(seed)

    def add_ids_and_duplicates(rows: list[dict]) -> list[dict]:
        """Assign capture IDs in arrival order and duplicate every fifth capture."""
        captures = [
            row | {"capture_id": capture_id} for capture_id, row in enumerate(rows, 1)
        ]
        return captures + captures[::5]

    page_ranges = [
        (1, 4),
        (1, 50),
        (2, 3),
        (3, 2),
        (-1, 3),
        (1, 1),
        (4, 6),
        (0, 0),
        (1, 4),
        (1, 3),
    ]
    crawls = [
        {
            "crawl_id": crawl_id,
            "base_url": gen.any(
                "https://guide.example/a", "https://guide.example/a?page=2"
            ),
        }
        | {"start_page": start, "end_page": end, "started_at": timestamp_at(0)}
        for crawl_id, (start, end) in enumerate(page_ranges, 1)
    ]
    archives = [
        {
            "crawl_id": crawl["crawl_id"],
            "url": crawl["base_url"] + page_query,
            "fetched_at": gen.moment(),
        }
        | {"http_status": gen.any(*[200] * 7, 399, 400, None), "html": gen.archive()}
        for crawl in [*crawls[:-1], crawls[0] | {"crawl_id": 99}]
        for page_query in ("", "?page=1", "?page=2", "?page=02", "?page=3", "?page=4")
        for _ in range(gen.any(0, 1, 1, 2, 2, 2, 2, 3))
    ]
    cleaned_rows = [
        gen.cleaned() | {"row_id": 3 * number, "written_at": gen.moment()}
        for number in range(150)
    ]
    lookup_urls = [*MAP_LINKS[:10], *map(lookup_url, cleaned_rows[:12])]
    final_urls = (
        "https://maps.example/@42.5,-73.25,17z/@1.0,2.0",
        "https://maps.example/@42,-73",
        None,
    )
    log_rows = [
        gen.enhanced()
        | {
            "log_id": log_id,
            "run_id": gen.random.randrange(70),
            "enhanced_at": gen.moment(),
        }
        for log_id in range(1, 151)
    ]
    log_rows += [row | {"log_id": row["log_id"] + 200} for row in log_rows[::6]]
    previously_loaded = log_rows[::4] + [gen.enhanced() for _ in range(25)]
    rows_by_key = {
        (row["restaurant_name"], row["cleaned_address"]): row
        for row in previously_loaded
    }
    existing_rows = [row for key, row in rows_by_key.items() if None not in key]
    existing_rows += [
        gen.enhanced()
        | {"restaurant_name": f"Stored {number}", "cleaned_address": "9 Pier"}
        for number in range(70)
    ]
    listing_csvs = [gen.csv_text() for _ in range(24)]

    tables = {
        "crawl_runs": crawls,
        "archive_pages": add_ids_and_duplicates(archives),
        "article_pages": add_ids_and_duplicates(
            [{"url": ARTICLES[0], "fetched_at": timestamp_at(0), "html": None}]
            + [
                {
                    "url": gen.any(*ARTICLES[2:]),
                    "fetched_at": gen.moment(),
                    "html": gen.article(),
                }
                for _ in range(45)
            ]
        ),
        "place_pages": add_ids_and_duplicates(
            [
                {"lookup_url": gen.any(*lookup_urls), "final_url": gen.any(*final_urls)}
                | {"fetched_at": gen.moment(), "html": gen.place()}
                for _ in range(50)
            ]
        ),
        "pages": [
            {
                "page_id": page_id,
                "url": gen.any(*URLS, *ARTICLES[:3]),
                "html": gen.any(gen.article(), gen.archive()),
            }
            for page_id in range(20)
        ],
        "listing_files": [
            {
                "file_id": file_id,
                "file_path": f"drop/{file_id}.csv",
                "received_at": timestamp_at(file_id),
                "csv_text": text,
            }
            for file_id, text in enumerate(listing_csvs + listing_csvs[:4], 1)
        ],
        "raw_listings": [
            gen.listing()
            | {
                "listing_id": 2 * number,
                "scraped_at": gen.any(None, gen.moment()),
                "source_url": gen.any(None, *ARTICLES),
            }
            for number in range(1, 161)
        ],
        "cleaned_listings": cleaned_rows,
        "enhanced_listings": log_rows,
        "restaurants": [
            row
            | {"id": 7 * number, "created_at": gen.moment(), "updated_at": gen.moment()}
            for number, row in enumerate(existing_rows, 1)
        ],
    }
    tables = {name: gen.random.sample(rows, len(rows)) for name, rows in tables.items()}
    stage_csvs = [gen.stage_text() for _ in range(24)]
    tables["stage_files"] = [
        {
            "file_id": file_id,
            "file_path": "stage.csv",
            "received_at": timestamp_at(file_id),
            "csv_text": text,
        }
        for file_id, text in enumerate(stage_csvs + stage_csvs[:4], 1)
    ]
    return tables
