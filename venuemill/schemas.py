"""Column groups and explicit table schemas. Schemas are never inferred, so a zip like 02139 stays a string."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINKS_COLUMN = "embedded_links"
LINKS_TYPE = ArrayType(
    StructType([StructField("text", StringType()), StructField("url", StringType())])
)

LISTING_COLUMNS = (
    "restaurant_name",
    "address",
    "restaurant_description",
    "phone",
    "website",
    "google_maps_link",
    LINKS_COLUMN,
    "venue_id",
)
ADDRESS_COLUMNS = ("cleaned_address", "city", "state", "zip")
BASIC_COLUMNS = (
    "star_rating",
    "number_of_reviews",
    "restaurant_category",
    "price_range",
    "latitude",
    "longitude",
)
OPTION_COLUMNS = (
    "accessibility",
    "service_options",
    "highlights",
    "popular_for",
    "offerings",
    "dining_options",
    "amenities",
    "atmosphere",
    "planning",
    "payments",
    "parking",
    "pets",
    "children",
    "crowd",
    "from_the_business",
)
DETAIL_COLUMNS = (*BASIC_COLUMNS, *OPTION_COLUMNS, "doesnt_offer")
CLEANED_COLUMNS = (*LISTING_COLUMNS, *ADDRESS_COLUMNS)
BUSINESS_COLUMNS = (*CLEANED_COLUMNS, *DETAIL_COLUMNS)
TEXT_COLUMNS = tuple(name for name in BUSINESS_COLUMNS if name != LINKS_COLUMN)

# Business columns in the order used for data exchange with external systems.
INTERCHANGE_COLUMNS = (
    "restaurant_name",
    "restaurant_description",
    "address",
    "phone",
    "website",
    "google_maps_link",
    *ADDRESS_COLUMNS,
    LINKS_COLUMN,
    "venue_id",
    *DETAIL_COLUMNS,
)

# Natural keys: listings use the address as scraped, while stored restaurants use the standardized address.
LISTING_KEY = ("restaurant_name", "address")
RESTAURANT_KEY = ("restaurant_name", "cleaned_address")

FLAG = BooleanType()
ID = LongType()
NUMBER = IntegerType()
TEXT = StringType()
TIME = TimestampType()


def build_table_schema(
    *business_columns: str, **metadata_columns: DataType
) -> StructType:
    """Build a schema of metadata columns followed by business columns, which are strings except for the links."""
    column_types = metadata_columns | {
        name: LINKS_TYPE if name == LINKS_COLUMN else TEXT for name in business_columns
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema.fields, *build_table_schema(**columns).fields])


TABLES = {
    "crawl_runs": build_table_schema(
        crawl_id=ID, base_url=TEXT, start_page=NUMBER, end_page=NUMBER, started_at=TIME
    ),
    "archive_pages": build_table_schema(
        capture_id=ID,
        crawl_id=ID,
        url=TEXT,
        fetched_at=TIME,
        http_status=NUMBER,
        html=TEXT,
    ),
    "article_pages": build_table_schema(
        capture_id=ID, url=TEXT, fetched_at=TIME, html=TEXT
    ),
    "place_pages": build_table_schema(
        capture_id=ID, lookup_url=TEXT, final_url=TEXT, fetched_at=TIME, html=TEXT
    ),
    "pages": build_table_schema(page_id=ID, url=TEXT, html=TEXT),
    "listing_files": build_table_schema(
        file_id=ID, file_path=TEXT, received_at=TIME, csv_text=TEXT
    ),
    "stage_files": build_table_schema(
        file_id=ID, file_path=TEXT, received_at=TIME, csv_text=TEXT
    ),
    "raw_listings": build_table_schema(
        *LISTING_COLUMNS, listing_id=ID, scraped_at=TIME, source_url=TEXT
    ),
    "cleaned_listings": build_table_schema(
        *CLEANED_COLUMNS, row_id=ID, written_at=TIME
    ),
    "enhanced_listings": build_table_schema(
        *BUSINESS_COLUMNS, log_id=ID, run_id=ID, enhanced_at=TIME
    ),
    "restaurants": build_table_schema(
        *BUSINESS_COLUMNS, id=ID, created_at=TIME, updated_at=TIME
    ),
    "latest_place_details": build_table_schema(
        *DETAIL_COLUMNS, lookup_url=TEXT, capture_id=ID, fetched_at=TIME, loaded=FLAG
    ),
    "staged_listings": build_table_schema(
        *INTERCHANGE_COLUMNS, stage=TEXT, stage_id=ID
    ),
}

# Key columns used to match rows when updating each table.
TABLE_KEYS = {
    "raw_listings": ("listing_id",),
    "cleaned_listings": ("row_id",),
    "restaurants": ("id",),
    "latest_place_details": ("lookup_url",),
}

# Optional lineage columns that record a row's source or how it was processed.
_FILE_LINEAGE_COLUMNS = dict(file_id=ID, record_no=NUMBER, links_error=FLAG)
LINEAGE_COLUMNS = {
    "raw_listings": dict(
        crawl_id=ID,
        capture_id=ID,
        card_pos=NUMBER,
        capture_count=ID,
        first_seen=TIME,
        last_seen=TIME,
    ),
    "cleaned_listings": dict(listing_id=ID, city_filled=FLAG, **_FILE_LINEAGE_COLUMNS),
    "enhanced_listings": dict(
        row_id=ID, lookup_url=TEXT, capture_id=ID, loaded=FLAG, **_FILE_LINEAGE_COLUMNS
    ),
    "restaurants": dict(action=TEXT, run_id=ID, log_id=ID),
}
