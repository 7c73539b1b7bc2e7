"""Test model output invariants on any dataset, and model accuracy on held-out rows."""

import random
import re
from collections import Counter
from html import escape
from itertools import combinations
from statistics import fmean

import pytest
from pyspark.sql.functions import avg, col, expr, when

from tests.support import markup
from tests.support.dom import parse
from tests.support.plain_listings import group_by, is_missing, standardize_addresses
from tests.support.plain_pages import distinct
from tests.support.tables import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    create_df,
    select_fields,
    rows_of,
)
from venuemill.models import address_parts, card_recovery, category, price, segments
from venuemill.queries import analytics_sql, cleaning_sql, learning
from venuemill.session import session_settings
from venuemill.sources.warehouse import read_table


def assign_split(label, number: int) -> str:
    return "unlabelled" if label is None else "test" if number % 5 == 0 else "train"


def group_by_split(rows: list[dict]) -> dict[str, list[dict]]:
    return group_by(rows, lambda row: row["split"])


def assert_labels(rows: list[dict], labels: dict) -> None:
    expected = [
        {"id": row_id, "label": label, "split": assign_split(label, row_id)}
        for row_id, label in labels.items()
    ]
    assert_same_rows(
        [select_fields(row, "id", "label", "split") for row in rows], expected
    )


def test_category_model_beats_majority_class_baseline(tables):
    rows = tables.result(learning.category_model)
    category_by_id = {
        row["id"]: row["restaurant_category"] for row in tables["restaurants"]
    }
    assert_labels(
        rows,
        {
            row_id: None if is_missing(label) else label
            for row_id, label in category_by_id.items()
        },
    )
    class_counts = Counter(row["label"] for row in group_by_split(rows)["train"])
    test_rows = group_by_split(rows)["test"]
    assert all(
        row["predicted_category"] in class_counts and 0 <= row["confidence"] <= 1
        for row in rows
    )
    if len(test_rows) >= 100:
        baseline_accuracy = fmean(
            row["label"] == max(class_counts, key=class_counts.get) for row in test_rows
        )
        assert (
            fmean(row["label"] == row["predicted_category"] for row in test_rows)
            >= baseline_accuracy + 0.1
        )


def test_price_model_beats_mean_baseline(tables):
    rows = tables.result(learning.price_level_model)
    assert_labels(
        rows,
        {
            row["id"]: row["price_level"]
            for row in tables.sql(analytics_sql.RESTAURANTS_TYPED)
        },
    )
    assert all(1 <= row["predicted_level"] <= 4 for row in rows)
    if len(test_rows := group_by_split(rows)["test"]) >= 50:
        train_mean = fmean(row["label"] for row in group_by_split(rows)["train"])
        baseline_mse = fmean((row["label"] - train_mean) ** 2 for row in test_rows)
        assert (
            fmean((row["label"] - row["predicted_level"]) ** 2 for row in test_rows)
            <= 0.75 * baseline_mse
        )


@pytest.mark.parametrize(
    ("predict", "column", "other_label", "prediction"),
    [
        (
            category.predict_categories,
            "restaurant_category",
            "Tea room",
            "predicted_category",
        ),
        (price.predict_price_levels, "price_range", "$$$$", "predicted_level"),
    ],
)
def test_models_learn_from_train_labels_only(
    spark, data_root, predict, column, other_label, prediction
):
    restaurants_df = read_table(spark, str(data_root / "sf0.01"), "restaurants")
    relabelled_df = restaurants_df.withColumn(
        column, when(col("id") % 5 == 0, other_label).otherwise(col(column))
    )
    assert_same_rows(
        predict(relabelled_df).select("id", prediction),
        rows_of(predict(restaurants_df).select("id", prediction)),
    )
    untrained_predictions = rows_of(predict(restaurants_df.filter("id % 5 = 0")))
    assert {row[prediction] for row in untrained_predictions} == {None}


def made_up_word(number: int) -> str:
    return "q" + f"{number:03d}".translate(str.maketrans("0123456789", "bdfgklmnpr"))


def test_category_model_handles_many_classes_and_large_vocabulary(spark):
    rows = [
        {"id": 5 * class_idx + sample_idx, "restaurant_category": f"Kind {class_idx}"}
        | {
            "restaurant_description": " ".join(
                made_up_word(40 * class_idx + i) for i in range(40 if sample_idx else 1)
            )
        }
        for class_idx in range(601)
        for sample_idx in range(5)
    ]
    predictions_df = category.predict_categories(create_df(spark, "restaurants", rows))
    assert predictions_df.filter("label = predicted_category").count() == len(rows)


@pytest.fixture
def wordy_restaurants(spark):
    """Return restaurants whose synthetic descriptions share common and rare words across categories."""
    rng = random.Random(3)
    rows = [
        {"id": i, "restaurant_category": f"Kind {i % 4}" if i % 7 else None}
        | {
            "restaurant_description": " ".join(
                made_up_word(i % 4 + int(rng.paretovariate(1))) for _ in range(6)
            )
        }
        for i in range(600)
    ]
    return create_df(
        spark,
        "restaurants",
        [*rows, {"id": 600}, {"id": 601, "restaurant_name": "Unheard"}],
    )


def test_category_scores_are_aggregated_without_shuffle(
    wordy_restaurants, any_scale, capsys
):
    category.predict_categories(wordy_restaurants).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchanges and not any(
        re.search(r"\b(sum|score|buf)#", exchange) for exchange in exchanges
    )


def test_category_predictions_are_independent_of_broadcast_limit(
    wordy_restaurants, any_scale, monkeypatch
):
    expected = rows_of(category.predict_categories(wordy_restaurants))
    assert len(expected) == 602
    for broadcast_limit in (0, 12):
        monkeypatch.setattr(category, "BROADCAST_WEIGHTS", broadcast_limit)
        assert_same_rows(category.predict_categories(wordy_restaurants), expected)


def test_price_model_handles_high_cardinality_features(spark):
    rows = [
        {
            "id": i,
            "restaurant_category": f"Kind {i // 25}",
            "price_range": ["$", "$$$$"][i // 25 % 2],
        }
        for i in range(25 * 4001)
    ]
    test_df = price.predict_price_levels(create_df(spark, "restaurants", rows)).filter(
        "split = 'test'"
    )
    assert (
        test_df.agg(avg(expr("int(abs(predicted_level - label) < 0.6)"))).first()[0]
        > 0.99
    )


def test_segmentation_does_not_truncate_large_option_vocabulary(spark):
    def build_options_text(start: int, count: int) -> str:
        return ", ".join(map(made_up_word, range(start, start + count)))

    rows = [
        {
            "id": i,
            "amenities": build_options_text(0, 10_050),
            "pets": build_options_text(i % 2 * 50, 50),
        }
        for i in range(6)
    ]
    actual = rows_of(
        segments.segment_restaurants(create_df(spark, "restaurants", rows), 2)
    )
    assert [row["squared_distance"] for row in actual] == pytest.approx([0] * 6)


def squared_distances(vectors: list[frozenset]) -> list[float]:
    centroid = {
        option: count / len(vectors)
        for option, count in Counter(item for row in vectors for item in row).items()
    }
    return [
        sum(((option in vector) - mean) ** 2 for option, mean in centroid.items())
        for vector in vectors
    ]


def test_segments_are_compact_with_exact_centroid_distances(tables):
    options_by_id = group_by(
        (row for row in tables.sql(analytics_sql.RESTAURANT_OPTIONS) if row["offered"]),
        lambda row: row["id"],
    )
    vectors = {
        key: frozenset((row["section"], row["option_text"]) for row in rows)
        for key, rows in options_by_id.items()
    }
    rows = tables.result(learning.restaurant_segments)
    assert sorted((row["id"], row["option_count"]) for row in rows) == sorted(
        (key, len(v)) for key, v in vectors.items()
    )
    assert len({(vectors[row["id"]], row["segment"]) for row in rows}) == len(
        set(vectors.values())
    )
    for segment, members in group_by(rows, lambda row: row["segment"]).items():
        assert segment in range(8)
        expected = squared_distances([vectors[row["id"]] for row in members])
        assert [row["squared_distance"] for row in members] == pytest.approx(
            expected, abs=1e-9
        )
    assert sum(row["squared_distance"] for row in rows) <= 0.92 * sum(
        squared_distances(list(vectors.values()))
    )


@pytest.mark.parametrize(
    "query", [learning.restaurant_segments, learning.duplicate_match_model]
)
def test_results_are_deterministic_across_partitionings(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    first_run = rows_of(query(spark, data_dir))
    with session_settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert_same_rows(query(spark, data_dir), first_run)


def test_duplicate_model_is_no_worse_than_name_match_baseline(tables):
    listings = {
        row["listing_id"]: row
        for row in standardize_addresses(
            tables.sql(cleaning_sql.LISTING_FIRST_ARRIVALS)
        )
    }
    blocks = group_by(
        sorted(listings),
        lambda listing_id: (
            listings[listing_id]["zip"][:5],
            re.match("[0-9]*", listings[listing_id]["cleaned_address"])[0],
        ),
    )
    expected = []
    for left_id, right_id in (
        pair
        for block_key, ids in blocks.items()
        if all(block_key)
        for pair in combinations(ids, 2)
    ):
        venue_ids = listings[left_id]["venue_id"], listings[right_id]["venue_id"]
        label = (
            None if any(map(is_missing, venue_ids)) else venue_ids[0] == venue_ids[1]
        )
        expected.append(
            {
                "left_id": left_id,
                "right_id": right_id,
                "label": label,
                "split": assign_split(label, left_id),
            }
        )

    rows = tables.result(learning.duplicate_match_model)
    assert_same_rows(
        [select_fields(row, "left_id", "right_id", "label", "split") for row in rows],
        expected,
    )
    assert all(
        0 <= row["match_score"] <= 1 and row["is_match"] == (row["match_score"] >= 0.5)
        for row in rows
    )
    if len(test_rows := group_by_split(rows)["test"]) >= 200:
        names = {
            listing_id: row["restaurant_name"] for listing_id, row in listings.items()
        }
        baseline_correct = sum(
            row["label"] == (names[row["left_id"]] == names[row["right_id"]])
            for row in test_rows
        )
        assert (
            sum(row["label"] == row["is_match"] for row in test_rows)
            >= baseline_correct
        )


def test_address_model_preserves_all_listings_and_digits(tables):
    rows = tables.result(learning.address_component_model)
    assert sorted(row["listing_id"] for row in rows) == sorted(
        row["listing_id"] for row in tables["raw_listings"]
    )
    for row in rows:
        assert 0 <= row["confidence"] <= 1
        digits = re.findall(
            "[0-9]", "".join(row[name] for name in address_parts.COMPONENTS)
        )
        assert sorted(digits) == sorted(re.findall("[0-9]", row["address"] or ""))


def generate_addresses(rng: random.Random, count: int) -> list[dict]:
    def generate_word() -> str:
        return "".join(
            rng.choices(["bra", "do", "fen", "li", "mor", "ta", "vek"], k=3)
        ).capitalize()

    cities = [
        rng.choice(
            [
                generate_word(),
                generate_word(),
                f"Port {generate_word()}",
                f"{generate_word()} Falls",
                f"St. {generate_word()}",
            ]
        )
        for _ in range(40)
    ]
    addresses = []
    for _ in range(count):
        street_prefix = f"{rng.randrange(1, 20000)} {rng.choice(['', 'N '])}"
        parts = {
            "street": f"{street_prefix}{generate_word()} {rng.choice(['St', 'Ave', 'Road'])}",
            "unit": rng.choice(
                ["", "", "", f"Suite {rng.randrange(300)}", f"#{rng.randrange(30)}"]
            ),
            "city": rng.choice([*cities, *[""] * 4]),
            "state": rng.choice(["NY", "TX", "FL", "OR"]),
            "zip": f"{rng.randrange(100000):05d}",
            "country": "",
        }
        foreign_parts = {
            "city": rng.choice(cities),
            "state": "",
            "zip": f"K{rng.randrange(9)}A 0B1",
            "country": "Norland",
        }
        addresses.append(parts | foreign_parts if rng.random() < 0.1 else parts)
    return addresses


def test_address_model_splits_held_out_addresses_without_commas(spark):
    def format_address(parts: dict, separator: str) -> str:
        region = f"{parts['state']} {parts['zip']}".strip()
        return separator.join(
            filter(
                None,
                [
                    parts["street"],
                    parts["unit"],
                    parts["city"],
                    region,
                    parts["country"],
                ],
            )
        )

    rng = random.Random(5)
    train_rows = generate_addresses(rng, 900)
    # A quarter of the held-out addresses use cities that are absent from the training data.
    train_rows, test_rows = train_rows[:750], train_rows[750:] + generate_addresses(
        rng, 50
    )
    addresses = [format_address(parts, " ") for parts in test_rows] + [
        format_address(parts, ", ") for parts in train_rows
    ]
    raw_df = create_df(
        spark,
        "raw_listings",
        [{"listing_id": i, "address": text} for i, text in enumerate(addresses)],
    )
    result_df = address_parts.split_addresses(
        raw_df, create_df(spark, "cleaned_listings", train_rows)
    )
    predictions = [
        select_fields(row, *address_parts.COMPONENTS)
        for row in rows_of(result_df.orderBy("listing_id"))
    ]
    assert (
        fmean(actual == expected for actual, expected in zip(predictions, test_rows))
        >= 0.95
    )
    assert (
        fmean(
            actual == expected
            for actual, expected in zip(predictions[len(test_rows) :], train_rows)
        )
        >= 0.99
    )


def test_address_model_retains_rare_tokens_in_large_vocabulary(spark):
    streets = (
        " ".join(made_up_word(6 * i + j) for j in range(6)) for i in range(17_000)
    )
    addresses = [f"1 {street}, Troy, NY 12180" for street in streets]
    addresses += ["1 Zza Zzb, Zzc, NY 12180", "1 Zzd, Zze Zzf, NY 12180"]
    addresses += ["1 Zza Zzb Zzc NY 12180", "1 Zzd Zze Zzf NY 12180"]
    raw_df = create_df(
        spark,
        "raw_listings",
        [{"listing_id": i, "address": text} for i, text in enumerate(addresses)],
    )
    cleaned_df = create_df(
        spark,
        "cleaned_listings",
        [{"city": city} for city in ("Troy", "Zzc", "Zze Zzf")],
    )
    result_df = (
        address_parts.split_addresses(raw_df, cleaned_df)
        .filter("listing_id > 17001")
        .orderBy("listing_id")
    )
    assert [row.city for row in result_df.collect()] == ["Zzc", "Zze Zzf"]


def test_card_recovery_extracts_cards_from_sample_redesign(tables):
    expected = [
        {
            "capture_id": capture["capture_id"],
            "card_pos": position,
            "restaurant_name": card.find("h2").text.strip(),
        }
        | {
            "address": card.find("address").text.strip(),
            "restaurant_description": card.find("p").text.strip(),
        }
        for capture in distinct(tables["article_pages"])
        for position, card in enumerate(
            parse(capture["html"]).find_all("article", "map-card"), 1
        )
    ]
    columns = (
        "capture_id",
        "card_pos",
        "restaurant_name",
        "address",
        "restaurant_description",
    )
    assert_same_rows(
        [
            select_fields(row, *columns)
            for row in tables.result(learning.redesigned_card_recovery)
        ],
        expected,
    )


def test_card_recovery_learns_multiple_unseen_layouts(spark):
    layouts = [
        '<li class="spot"><span class="where">{address}</span><h3><a>{restaurant_name}</a></h3>'
        "<div><p>{restaurant_description}</div><button>Book a table for this evening now</button></li>",
        "<h4>{restaurant_name}</h4><blockquote>{restaurant_description}</blockquote><small>{address}</small>",
    ]
    venues = [
        {"restaurant_name": f"Al's & Co {i}", "address": f"{i} Elm St, Troy, NY 12180"}
        | {
            "restaurant_description": f"The kitchen has served its smoky ribs since {1950 + i}."
        }
        for i in range(24)
    ]
    pages = [
        {"capture_id": 99, "url": "/usual", "html": markup.card("Usual", "1 Oak St")}
    ]
    for i in range(4):
        escaped_venues = [
            {name: escape(text) for name, text in venue.items()}
            for venue in venues[6 * i : 6 * i + 6]
        ]
        body = "".join(layouts[i % 2].format(**venue) for venue in escaped_venues)
        pages.append(
            {
                "capture_id": i,
                "url": "/new",
                "html": f"<h1>Where to eat {i}</h1><main>{body}</main>",
            }
        )
    known_listings_df = create_df(spark, "raw_listings", venues[::3])
    result_df = card_recovery.recover_cards(
        create_df(spark, "article_pages", pages + pages[:2]), known_listings_df
    )
    expected = [
        venue | {"capture_id": i // 6, "card_pos": i % 6 + 1, "is_new": i % 3 > 0}
        for i, venue in enumerate(venues)
    ]
    assert_same_rows(result_df.drop("url", "support"), expected)


def test_card_recovery_distinguishes_table_columns_and_ignores_sidebars(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    captures_df = spark.read.parquet(f"{data_dir}/redesigned_pages.parquet")
    cards_by_capture = group_by(
        rows_of(
            card_recovery.recover_cards(
                captures_df, read_table(spark, data_dir, "raw_listings")
            ).orderBy("card_pos")
        ),
        lambda card: card["capture_id"],
    )
    table_captures = rows_of(captures_df.filter("html LIKE '%</table>%</aside>%'"))
    assert table_captures
    for capture in table_captures:
        rows = [
            [cell.text.strip() for cell in row.find_all("td")]
            for row in parse(capture["html"]).find_all("tr")
        ]
        expected = [
            (cells[0], cells[3] or "Address Not Found")
            for cells in rows
            if cells and cells[0]
        ]
        assert [
            (card["restaurant_name"], card["address"])
            for card in cards_by_capture[capture["capture_id"]]
        ] == expected


def test_address_model_matches_manually_labelled_addresses(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    reviewed_df = spark.read.parquet(
        f"{data_dir}/reviewed_addresses.parquet"
    ).withColumn("listing_id", -col("review_id"))
    raw_df = read_table(spark, data_dir, "raw_listings").unionByName(
        reviewed_df.select("listing_id", "address"), True
    )
    result_df = address_parts.split_addresses(
        raw_df, read_table(spark, data_dir, "cleaned_listings")
    )
    columns = ["listing_id", *address_parts.COMPONENTS]
    expected = rows_of(reviewed_df.select(columns).dropna())
    predictions_by_id = {
        row["listing_id"]: row for row in rows_of(result_df.select(columns))
    }
    assert (
        fmean(predictions_by_id[row["listing_id"]] == row for row in expected) >= 0.95
    )
