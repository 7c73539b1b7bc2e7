"""Test column expressions on hand-picked and generated strings. All addresses, pages and files are synthetic."""

import ast
from urllib.parse import quote

import pyarrow as pa
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from tests.support import dom, plain_listings
from tests.support.tables import select_fields, rows_of
from venuemill.functions import text
from venuemill.functions.html import (
    PARSE_ERROR,
    TEXT,
    TEXT_BLOCKS,
    Tag,
    attribute,
    find_all,
    first,
    from_html,
    record,
)
from venuemill.functions.urls import percent_encode
from venuemill.listings.addresses import TAIL_STATE_RULES, standardize_addresses
from venuemill.schemas import ADDRESS_COLUMNS

# Each Hypothesis example triggers a Spark job, so generate a whole batch of strings per example.
batch_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def text_batches(*fragments: str, longest: int = 12) -> st.SearchStrategy[list[str]]:
    def generate_batch(rng) -> list[str]:
        return [
            "".join(rng.choices(fragments, k=rng.randint(0, longest)))
            for _ in range(1500)
        ]

    return st.randoms(use_true_random=True).map(generate_batch)


def create_string_df(spark, values: list, column_name: str = "value"):
    return spark.createDataFrame(pa.table({column_name: pa.array(values, pa.string())}))


def apply_column_function(spark, function, values: list) -> list:
    return [
        row["result"]
        for row in rows_of(
            create_string_df(spark, values).select(
                function(col("value")).alias("result")
            )
        )
    ]


def split(spark, addresses: list, *rules) -> list[tuple]:
    rows = rows_of(
        standardize_addresses(create_string_df(spark, addresses, "address"), *rules)
    )
    return [tuple(select_fields(row, *ADDRESS_COLUMNS).values()) for row in rows]


def test_standardize_addresses_with_stored_key_rules(spark):
    cases = {
        "123 Main St, New York, New York 10001": ("123 Main St", "NY", "NY", "10001"),
        "12 & 14b Elm St, Suite 200, Boston, MA 02139-1234": (
            "12-14b Elm St, #200",
            "Boston",
            "MA",
            "02139-1234",
        ),
        "1600 K St NW, Washington, D.C. 20001": ("1600 K St NW", "WA", "DC", "20001"),
        "1600 K St NW, D.C. 20001": ("1600 K St NW", "WA", "DC", "20001"),
        "10 Hill Rd, Charleston, West Virginia 25301": (
            "10 Hill Rd",
            "Charleston",
            "",
            "25301",
        ),
        "5 Oak St, Chicago IL 60601": ("5 Oak St", "", "", "60601"),
        "12345 Main St": ("", "", "", "12345"),
        "7 Bay Ave, TX": ("7 Bay Ave", "", "TX", ""),
        "9 Rue X, Paris, France": ("9 Rue X, Paris", "France", "", ""),
        None: ("", "", "", ""),
        " , ,": ("", "", "", ""),
        "20 Virginia Ave, Reno, NV 89501": ("20 VA Ave", "Reno", "NV", "89501"),
        "1 Elm St Apt#5, Troy, NY 12180": ("1 Elm St Apt#5", "Troy", "NY", "12180"),
        "1 Elm St # 5, Troy, NY 12180": ("1 Elm St # 5", "Troy", "NY", "12180"),
        "2 Pine St, Floor 3, Troy, ny 12180": ("2 Pine St, #3", "Troy", "", "12180"),
        "3 A St, Austin, TX78701": ("3 A St", "Austin", "TX", "78701"),
        "3 A St, Austin, 78701 TX": ("3 A St", "Austin", "TX", "78701"),
        "4 B St, Washington, District of Columbia 20002": (
            "4 B St",
            "WA",
            "DC",
            "20002",
        ),
        "4 B St, DC 20002": ("4 B St", "WA", "DC", "20002"),
        "5 C St, Suite 2, NY 10001": ("5 C St", "Suite 2", "NY", "10001"),
        "5 C St, Troy, NY 10001, US": ("5 C St, Troy", "NY 10001", "US", ""),
    }
    assert dict(zip(cases, split(spark, list(cases)))) == cases


def test_standardize_addresses_with_trailing_state_rules(spark):
    cases = {
        "20 Virginia Ave, New York, new york 10001, ": (
            "20 Virginia Ave",
            "New York",
            "NY",
            "10001",
        ),
        "10 Hill Rd, Charleston, West Virginia 25301": (
            "10 Hill Rd",
            "Charleston",
            "WV",
            "25301",
        ),
        "4 B St, D.C. 20002": ("4 B St", "Washington", "DC", "20002"),
        "7 Ohio St": ("7 OH St", "", "", ""),
    }
    assert dict(zip(cases, split(spark, list(cases), TAIL_STATE_RULES))) == cases


@batch_settings
@given(
    text_batches(
        *(
            ",",
            ",",
            " ",
            " ",
            " ",
            "\xa0",
            "\n",
            "12345",
            "12345",
            "-6789",
            "٣٣٣٣٣",
            "7",
        ),
        *("&", "#", "b", "ñ", "\u0303", "_"),
        *(
            "NY",
            "D.C.",
            "A",
            "É",
            "west ",
            "Virginia",
            "ar",
            "KANSAS",
            "Kan\u017fas",
            "OH\u0130O",
        ),
        *("Florida", "Suite", "fl"),
    )
)
def test_address_parsing_matches_reference(spark, addresses):
    expected = [
        tuple(plain_listings.parse_address(address).values()) for address in addresses
    ]
    assert dict(zip(addresses, split(spark, addresses))) == dict(
        zip(addresses, expected)
    )


@batch_settings
@given(
    text_batches(
        *text.WHITE_SPACE,
        "a",
        "É",
        "\u200b",
        "🍽",
        "Not available",
        " Not Found",
        longest=5,
    )
)
def test_whitespace_and_missing_values(spark, values):
    def apply_text_functions(column):
        return struct(text.strip(column), text.fold(column), text.is_missing(column))

    expected = [
        [
            value.strip(),
            plain_listings.normalize_text(value),
            plain_listings.is_missing(value),
        ]
        for value in values
    ]
    assert [
        list(row.values())
        for row in apply_column_function(spark, apply_text_functions, values)
    ] == expected


def test_percent_encoding(spark):
    values = ["".join(map(chr, range(300))), "食堂 🍽", "%2F%7E+*"]
    assert apply_column_function(spark, percent_encode, values) == [
        quote(value) for value in values
    ]


@batch_settings
@given(
    text_batches(
        *(
            "<div class='a b'>",
            "<DIV CLASS=b>",
            "<div class=ab>",
            "</div>",
            "</DIV >",
            "<div class='b'/>",
        ),
        *(
            "<a href='/x?a=1&amp;b=>'>",
            "<a href=/y/>",
            "<a href>",
            '<a\nid="<i>">',
            "</a>",
            "<br>",
            "<img src=x />",
        ),
        *(
            "<!-- <a href=no> -->",
            "<script>'<a></div>'</script>",
            "<STYLE>a>p{}</style>",
            "<!DOCTYPE html>",
        ),
        *(
            "text ",
            "&lt;b&gt;",
            "&#x27;&nbsp;",
            "1 < 2 & 3 ",
            "</b>",
            "<p>",
            "</p>",
            "<script/>",
            "<styled>",
        ),
        longest=25,
    )
)
def test_from_html_matches_reference_dom_parser(spark, pages):
    extractor = find_all(
        Tag("div", "b"),
        record(
            text=TEXT,
            hrefs=find_all(Tag("a"), attribute("href")),
            p=first(Tag("p"), TEXT),
        ),
    )
    expected = {
        page: [
            {
                "text": div.text,
                "hrefs": [link.get("href") for link in div.find_all("a")],
            }
            | {"p": div.find("p").text if div.find("p") else None}
            for div in dom.parse(page).find_all("div", "b")
        ]
        for page in pages
    }
    assert (
        dict(
            zip(
                pages,
                apply_column_function(
                    spark, lambda html: from_html(html, extractor), pages
                ),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("page", "links"),
    [
        (None, []),
        (
            '<a href="/?a=1&region=2&copy;">x</a>',
            [{"text": "x", "href": "/?a=1&region=2©"}],
        ),
        ('<a>kept<a href="/cut', [{"text": "kept", "href": None}]),
        ("<a>kept<!-- <a>never closed", [{"text": "kept", "href": None}]),
        pytest.param(
            "<p>" * 50_000 + "<a>deep" + "</b>" * 50_000,
            [{"text": "deep", "href": None}],
            id="deep",
        ),
    ],
)
def test_from_html_handles_null_and_malformed_input(spark, page, links):
    extractor = find_all(Tag("a"), record(text=TEXT, href=attribute("href")))
    assert apply_column_function(
        spark, lambda html: from_html(html, extractor), [page]
    ) == [links]


def test_text_blocks_are_the_outermost_elements_with_text(spark):
    page = '<main> <div class="card on"><p><b>Hot</b> soup</p><br><h2><a>Ash</a></h2></div></main>'
    (blocks,) = apply_column_function(
        spark, lambda html: from_html(html, TEXT_BLOCKS), [page]
    )
    actual = [(block["path"], block["text"]) for block in blocks]
    assert actual == [
        ("main > div.card > p", "Hot soup"),
        ("main > div.card > h2 > a", "Ash"),
    ]


def test_from_html_handles_oversized_numeric_entities(spark):
    page = (
        f"<a href='&#{'9' * 5000};'>&#{'9' * 5000};&#{'0' * 5000}65;&#{'0' * 5000};</a>"
    )
    (link,) = apply_column_function(
        spark,
        lambda html: from_html(
            html, first(Tag("a"), record(t=TEXT, h=attribute("href")))
        ),
        [page],
    )
    assert link == {"t": "\ufffdA\ufffd", "h": "\ufffd"}


def test_parse_failure_returns_partial_result_and_error(spark):
    int_extractor = TEXT._replace(
        read=lambda page, element: str(int(page.text(element) or 0))
    )
    extractor = record(numbers=find_all(Tag("b"), int_extractor), fault=PARSE_ERROR)
    valid_result, partial_result = apply_column_function(
        spark,
        lambda html: from_html(html, extractor),
        ["<b>1</b>", "<b>1</b><b>2</b><b>x</b>"],
    )
    assert valid_result == {"numbers": ["1"], "fault": None}
    assert partial_result["numbers"] == ["1", "2"] and partial_result[
        "fault"
    ].startswith("ValueError")
