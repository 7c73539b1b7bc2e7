import random

import numpy as np

from tests.llm.support import with_conflicting_columns
from venuemill.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, train_url_model

RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "tie.example", "/"),
    UrlRule(ALLOW, "tie.example", "/"),
]
UNTRAINED_WEIGHTS = np.zeros(17)


def generate_urls(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        name = rng.choice(["garden", "library", "kitchen", "travel"])
        page = rng.randrange(10**4)
        yield [
            (f"https://{name}{page}.example/articles/{page}", False),
            (f"http://www.{name}.example/{name}/{page}.html", False),
            (f"https://{name}-casino{page}.example/articles/{page}", True),
            (f"http://www.{name}.example/cheap-pills/{page}.html", True),
        ][i % 4]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.COM/en/A?x=/1#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com?to=http://x/en/", "example.com", "", None, ALLOW),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, ALLOW),
        ("x/y://É.tie.example/a\nb", "É.tie.example", "/a\nb", "tie.example/", BLOCK),
        (
            "http://a.example/" + "x" * 200_000,
            "a.example",
            "/" + "x" * 200_000,
            None,
            ALLOW,
        ),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string"),
        "host rule verdict",
    )
    result_df = filter_urls(pages_df, UNTRAINED_WEIGHTS, RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert list(map(tuple, result_df.collect())) == cases


def test_model_learns_from_hosts_and_paths_and_rules_override_it(spark):
    schema = "url string, blocked boolean"
    training_df = spark.createDataFrame(
        [*generate_urls(0, 300), (None, True), ("http://a.example/", None)], schema
    )
    weights = train_url_model(
        with_conflicting_columns(training_df, "features margin"), max_examples=100
    )
    holdout_rows = [
        *generate_urls(1, 200),
        ("https://garden-casino7.com/articles/7", False),
    ]
    predictions = filter_urls(
        spark.createDataFrame(holdout_rows, schema), weights, RULES
    ).collect()
    assert all((row.verdict == BLOCK) == row.blocked for row in predictions)
    assert predictions[-1].block_probability > 0.5


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, data_root, capsys):
    filter_urls(
        spark.read.parquet(str(data_root / "sf0.001/pages.parquet")),
        UNTRAINED_WEIGHTS,
        RULES,
    ).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange")
    )


def test_empty_input_returns_zero_weights_and_no_rows(spark):
    empty_df = spark.createDataFrame([], "url string, blocked boolean")
    weights = train_url_model(empty_df)
    assert not weights.any() and filter_urls(empty_df, weights).collect() == []
