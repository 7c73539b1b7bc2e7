"""Test that Python workers hold a bounded amount of HTML in memory. All pages are synthetic."""

import sys

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, expr

from tests.support import markup
from tests.support.tables import timestamp_at, rows_of, write_tables
from venuemill.extract import archives, articles
from venuemill.functions.html import TEXT, from_html, record
from venuemill.plans import collect
from venuemill.streaming import listings

NAMES = [f"Venue {i}" for i in range(96)]
PADDING = f"<!--{'x' * 2**19}-->"


@pytest.fixture
def plain_session(spark):
    """Return a session that uses Spark's default Arrow batch size."""
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    return session


def from_small_batches(html, shape):
    """Wrap ``from_html`` to fail the job if an Arrow batch exceeds 5 MB."""

    def check_batch_size(batch: pa.Array) -> pa.Array:
        if batch.nbytes > 5 * 2**20:
            raise ValueError(f"A batch of {batch.nbytes} bytes reached Python.")
        return batch

    return from_html(arrow_udf(check_batch_size, "string")(html), shape)


def generate_large_articles() -> list[dict]:
    return [
        {
            "capture_id": i,
            "fetched_at": timestamp_at(i),
            "url": f"https://guide.example/{i}",
        }
        | {"html": PADDING + markup.card(name, "1 Oak St, Ash, MA 12180")}
        for i, name in enumerate(NAMES)
    ]


def test_parsed_records_are_released_before_batch_ends(plain_session):
    # Every parsed record still held as a Python object references this string, so its refcount tracks live records.
    sentinel = "the same for every page"
    shape = record(
        text=TEXT,
        mark=TEXT._replace(read=lambda *_: sentinel),
        held=TEXT._replace(read=lambda *_: str(sys.getrefcount(sentinel))),
    )
    html = expr(
        "if(id % 9 = 0, NULL, concat(id, '<!--', repeat('x', if(id = 50, 3000000, 100000)), '-->'))"
    )
    pages_df = plain_session.range(0, 100, 1, 1).select(
        from_html(html, shape).alias("page")
    )
    parsed_rows = rows_of(pages_df.select("page.*"))
    assert [row["text"] for row in parsed_rows] == [
        str(i) if i % 9 else "" for i in range(100)
    ]
    ref_counts = [int(row["held"]) for row in parsed_rows]
    assert 0 < max(ref_counts) - min(ref_counts) < 15


def test_streaming_ingest_limits_arrow_batch_size(plain_session, tmp_path, monkeypatch):
    monkeypatch.setattr(articles, "from_html", from_small_batches)
    source_dir = write_tables(
        tmp_path / "source", article_pages=generate_large_articles(), raw_listings=[]
    )
    appended_df = listings.ingest_articles(
        plain_session, source_dir, str(tmp_path / "target")
    ).rows
    assert sorted(row["restaurant_name"] for row in rows_of(appended_df)) == sorted(
        NAMES
    )


def test_crawl_limits_arrow_batch_size(plain_session, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "from_html", from_small_batches)
    monkeypatch.setattr(articles, "from_html", from_small_batches)
    crawl_ids = range(len(NAMES))
    source_dir = write_tables(
        tmp_path / "source",
        crawl_runs=[
            {
                "crawl_id": crawl_id,
                "base_url": "/archive",
                "start_page": 1,
                "end_page": 1,
            }
            for crawl_id in crawl_ids
        ],
        archive_pages=[
            {
                "capture_id": crawl_id,
                "crawl_id": crawl_id,
                "fetched_at": timestamp_at(0),
                "url": "/archive",
                "http_status": 200,
            }
            | {"html": PADDING + markup.archive(f"/{crawl_id}")}
            for crawl_id in crawl_ids
        ],
        article_pages=generate_large_articles(),
        raw_listings=[],
    )
    cleaned_df = collect.crawl_and_clean(
        plain_session, source_dir, str(tmp_path / "target")
    ).rows
    assert sorted(row["restaurant_name"] for row in rows_of(cleaned_df)) == sorted(
        NAMES
    )


@pytest.mark.parametrize(
    ("job", "written"),
    [(collect.queue_articles, 1), (collect.quarantine_cards, 0)],
    ids=["queue", "quarantine"],
)
def test_table_write_limits_arrow_batch_size(
    plain_session, tmp_path, monkeypatch, job, written
):
    monkeypatch.setattr(articles, "from_html", from_small_batches)
    source_dir = write_tables(
        tmp_path / "source",
        crawl_runs=[
            {"crawl_id": 1, "base_url": "/archive", "start_page": 1, "end_page": 1}
        ],
        archive_pages=[
            {
                "capture_id": 1,
                "crawl_id": 1,
                "fetched_at": timestamp_at(0),
                "url": "/archive",
                "http_status": 200,
            }
            | {"html": markup.archive("/never-captured")}
        ],
        article_pages=generate_large_articles(),
    )
    assert (
        job(plain_session, source_dir, str(tmp_path / "target")).rows.count() == written
    )
    assert (
        plain_session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None)
        is None
    )
