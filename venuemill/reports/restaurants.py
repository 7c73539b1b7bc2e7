"""Typed views and summary statistics for the restaurants table, which stores its values as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    flatten,
    grouping,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
)

from venuemill.functions import values
from venuemill.functions.states import is_state_code
from venuemill.functions.text import (
    NOT_AVAILABLE,
    fold,
    is_non_empty,
    or_default,
    strip,
)
from venuemill.functions.times import format_utc
from venuemill.operators.grouping import top_n_per_group
from venuemill.operators.joins import lookup_join
from venuemill.schemas import LINKS_COLUMN, OPTION_COLUMNS

TYPED_COLUMNS = (
    "id",
    "restaurant_name",
    "city",
    "state",
    "restaurant_category",
    "rating",
    "review_count",
    "price_level",
    "lat",
    "lon",
)


def with_numeric_columns(restaurants: DataFrame) -> DataFrame:
    """Add ``rating``, ``review_count``, ``price_level``, ``lat`` and ``lon``. Invalid values parse to null."""
    numeric_columns = {
        "rating": values.parse_rating(),
        "review_count": values.review_count(),
        "price_level": values.price_level(),
    }
    return restaurants.withColumns(numeric_columns | values.parse_coordinates())


def normalize_zip_codes(restaurants: DataFrame) -> DataFrame:
    """Split each zip into its five-digit code and ZIP+4 extension, restoring lost leading zeros."""
    return restaurants.select(
        "id",
        "zip",
        values.parse_zip5().alias("zip5"),
        values.parse_zip_plus4().alias("plus4"),
        values.zip_status().alias("status"),
    )


def build_options_array(*section_columns: str) -> Column:
    """Build an array of (``section``, ``option_text``) structs from the distinct options in the given columns."""

    def parse_options(section: Column) -> Column:
        option_texts = array_except(
            transform(split(section["joined"], ", "), strip), lit(["", NOT_AVAILABLE])
        )
        return transform(
            option_texts,
            lambda text: struct(
                section["section"].alias("section"), text.alias("option_text")
            ),
        )

    structs_sql = ", ".join(
        f"struct('{name}' AS section, {name} AS joined)" for name in section_columns
    )
    return flatten(
        transform(
            expr(f"filter(array({structs_sql}), column -> column.joined IS NOT NULL)"),
            parse_options,
        )
    )


def options(restaurants: DataFrame) -> DataFrame:
    """Return one row per restaurant and distinct option, with an ``offered`` flag."""
    exploded_options = restaurants.select(
        "id", inline(build_options_array(*OPTION_COLUMNS, "doesnt_offer"))
    )
    return exploded_options.withColumn("offered", col("section") != "doesnt_offer")


def compute_option_prevalence(restaurants: DataFrame) -> DataFrame:
    """Compute the share of restaurants in each category that offer each option, and their mean rating."""
    df = restaurants.withColumns(
        {"category": or_default("restaurant_category"), "rating": values.parse_rating()}
    )
    option_stats = (
        df.select("category", "rating", inline(build_options_array(*OPTION_COLUMNS)))
        .groupBy("category", "section", "option_text")
        .agg(count("*").alias("restaurant_count"), avg("rating").alias("mean_rating"))
    )
    category_sizes = df.groupBy("category").agg(count("*").alias("category_size"))
    return lookup_join(option_stats, category_sizes, ["category"]).selectExpr(
        "category",
        "section",
        "option_text",
        "restaurant_count",
        "restaurant_count / category_size AS prevalence",
        "mean_rating",
    )


def rank_top_rated_by_city(
    restaurants: DataFrame, top_n: int = 10, min_reviews: int = 50
) -> DataFrame:
    """Return the ``top_n`` restaurants per city by rating, among those with at least ``min_reviews`` reviews."""
    typed_restaurants = with_numeric_columns(
        restaurants.filter("state <> '' AND city <> ''")
    )
    eligible_restaurants = typed_restaurants.filter(
        col("rating").isNotNull() & (col("review_count") >= min_reviews)
    )
    order_by = [desc("rating"), desc("review_count"), "id"]
    top_restaurants = top_n_per_group(
        eligible_restaurants, ["state", "city"], order_by, top_n, "city_rank"
    )
    return top_restaurants.select(
        "state",
        "city",
        "city_rank",
        "id",
        "restaurant_name",
        "cleaned_address",
        "rating",
        "review_count",
    )


def build_location_rollup(restaurants: DataFrame) -> DataFrame:
    """Roll up restaurant counts and ratings by zip, city and state, with a grand total."""
    location_columns = ["state", "city", "zip"]
    df = (
        with_numeric_columns(restaurants)
        .select(*location_columns, "restaurant_name", "rating", "review_count")
        .fillna("", location_columns)
    )
    measures = [
        expr("count(*) AS restaurant_count"),
        expr("count(DISTINCT restaurant_name) AS name_count"),
        expr("count(rating) AS rated_count"),
        expr("avg(rating) AS mean_rating"),
        expr("nvl(sum(review_count), 0) AS review_total"),
        expr(
            "try_divide(sum(rating * review_count), sum(nvl2(rating, review_count, NULL))) AS weighted_rating"
        ),
    ]
    level = (
        when(grouping("zip") == 0, "zip")
        .when(grouping("city") == 0, "city")
        .otherwise("state")
    )
    subtotals = df.groupingSets(
        [location_columns, location_columns[:2], location_columns[:1]],
        *location_columns,
    ).agg(level.alias("level"), *measures)
    # Unlike an empty grouping set, a global aggregate returns a row even when the table is empty.
    grand_total = df.agg(lit("all").alias("level"), *measures)
    rollup = subtotals.unionByName(grand_total, allowMissingColumns=True).fillna(
        "", location_columns
    )
    return rollup.select("level", *location_columns, *grand_total.columns[1:])


def summarize_chains(restaurants: DataFrame) -> DataFrame:
    """Compute location counts and rating statistics for names with multiple locations, ignoring case and spacing."""
    state = when(is_non_empty("state"), col("state"))
    city = when(is_non_empty("city"), col("city"))
    chains = (
        restaurants.withColumns(
            {"chain_name": fold("restaurant_name"), "rating": values.parse_rating()}
        )
        .groupBy("chain_name")
        .agg(
            count("*").alias("location_count"),
            count_distinct(state).alias("state_count"),
            count_distinct(state, city).alias("city_count"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            avg("rating").alias("mean_rating"),
        )
    )
    return chains.filter("location_count > 1")


def find_invalid_values(restaurants: DataFrame) -> DataFrame:
    """Return one row per non-null value that fails validation, with the reason in ``problem``."""
    validation_rules = {
        "star_rating": when(values.parse_rating().isNull(), "not a rating from 1 to 5"),
        "number_of_reviews": when(values.review_count().isNull(), "not a whole number"),
        "latitude": when(
            values.parse_coordinates(longitude=lit("0"))["lat"].isNull(),
            "not a latitude",
        ),
        "longitude": when(
            values.parse_coordinates(latitude=lit("0"))["lon"].isNull(),
            "not a longitude",
        ),
        "state": when(~is_state_code(col("state")), "not a state code"),
        "zip": when(values.zip_status() == "repaired", "read as a number").when(
            values.parse_zip5().isNull(), "not a zip"
        ),
    }
    validation_results = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("column_value"),
            rule.alias("problem"),
        )
        for name, rule in validation_rules.items()
    ]
    return restaurants.select("id", inline(array(*validation_results))).dropna()


def get_sample_record(restaurants: DataFrame) -> DataFrame:
    """Unpivot the non-null fields of the restaurant with the lowest id into ``column_name`` and ``column_value``."""
    string_columns = {
        "id": col("id").cast("string"),
        "created_at": format_utc("created_at"),
        "updated_at": format_utc("updated_at"),
        LINKS_COLUMN: array_join(f"{LINKS_COLUMN}.url", ", "),
    }
    # Collect the id first so that predicate pushdown can skip row groups when scanning all columns.
    sample = restaurants.filter(
        col("id") == lit(restaurants.agg(F.min("id")).first()[0])
    ).withColumns(string_columns)
    return sample.unpivot([], sample.columns, "column_name", "column_value").filter(
        "column_value IS NOT NULL"
    )
