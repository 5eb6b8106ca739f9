"""Tests for the negation- and word-order-aware sentiment scorer. The small corpus is synthetic."""

import math
from itertools import product

import pytest
from pyspark.sql.functions import avg, col, count

from tests.odd_tables import (
    SHEET_HEADER,
    make_quote_page,
    make_profile_json,
    make_news_row,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    collect_rows,
    sample_tables_dir,
    write_tables,
)
from tickertone.cli import main
from tickertone.plans import loads
from tickertone.sources.inputs import read_table
from tickertone.sources.table import Table

# "superb" and "awful" never appear negated in the training data.
TEMPLATES_BY_LABEL = {
    "positive": [
        "a good {}",
        "a superb {}",
        "not a bad {}",
        "never a bad {}",
        "{} beats rival",
    ],
    "negative": [
        "a bad {}",
        "an awful {}",
        "not a good {}",
        "never a good {}",
        "rival beats {}",
    ],
    "neutral": [
        "a flat {}",
        "not a flat {}",
        "never a flat {}",
        "an ordinary {}",
        "the {}",
    ],
}
EXAMPLES = [
    (template.format(noun), label)
    for label, templates in TEMPLATES_BY_LABEL.items()
    for template, noun, _ in product(
        templates, ["quarter", "week", "result"], range(12)
    )
]
UNSEEN = {
    "A good year": "positive",
    "Not a good year": "negative",
    "it isn’t superb": "negative",
    "hardly awful": "positive",
    "not a flat year": "neutral",
    "no, a superb year": "positive",
    "not only superb": "positive",
    "result beats rival": "positive",
    "rival beats result": "negative",
}


def make_texts_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "content string")


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "content string, label string")


def test_loads_use_saved_model_and_exclude_holdout_posts_from_training(spark, tmp_path):
    fetched_at = at("04-05 16:00")
    warehouse_dir = tmp_path / "store"
    model_dir = tmp_path / "model"
    history = [(*example, at("03-01")) for example in EXAMPLES]
    history += [("a superb year", "negative", at("03-18"))] * 200
    tweets = [
        SHEET_HEADER,
        [str(fetched_at), "A", "not awful"],
        ["2024-04-04 16:00:00", "A", "awful"],
    ]
    source = write_tables(
        tmp_path / "source",
        watchlist=[("A",)],
        company_profiles=[("A", fetched_at, make_profile_json("Alpha"))],
        tweet_headline=[
            (n, None, text, time) for n, (text, _, time) in enumerate(history)
        ],
        analysis=[(n, n, 1.0, label) for n, (_, label, _) in enumerate(history)],
        news_pages=[
            (
                1,
                "A",
                fetched_at,
                make_quote_page(make_news_row("9:30AM", "Not A Superb Year")),
            )
        ],
        tweet_sheets=[(1, "stock_tweets", fetched_at, tweets)],
    )

    def run_load():
        result = loads.order_aware_sentiment_load(
            spark, source, warehouse_dir, model_dir
        )
        return collect_rows(result.select("origin", "stored_label", "sentiment_label"))

    holdout_rows = [("stored", "negative", "positive")] * 200
    assert_rows(
        run_load(),
        [*holdout_rows, ("news", None, "negative"), ("tweet", None, "positive")],
    )
    analyses = collect_rows(read_table(spark, warehouse_dir, "analysis"))
    assert_rows(run_load(), holdout_rows)
    assert_rows(read_table(spark, warehouse_dir, "analysis"), analyses)

    options = [
        "--warehouse",
        str(warehouse_dir),
        "--scorer",
        str(model_dir),
        "--lookback-hours",
        "24",
    ]
    main(["tweet_ingest", source, *options], spark)
    (new_analysis,) = set(
        collect_rows(read_table(spark, warehouse_dir, "analysis"))
    ) - set(analyses)
    assert new_analysis[-1] == "negative"


def test_meets_holdout_accuracy_and_loads_same_posts_as_standard_ingest(
    spark, tmp_path
):
    source = sample_tables_dir("sf0.01")
    result = loads.order_aware_sentiment_load(spark, source, output=tmp_path)
    report = {
        row[0]: row[1:]
        for row in collect_rows(Table(spark, tmp_path / "accuracy").read())
    }
    assert report["all"][1] > report["all"][2] + 0.3
    assert report["negated"][0] >= 100 and report["negated"][1] >= 0.8
    is_correct = (col("sentiment_label") == col("stored_label")).cast("int")
    assert_rows(
        result.select(count("stored_label"), avg(is_correct)), [report["all"][:2]]
    )

    expected_sql = """SELECT 'news' AS origin, post_time, content FROM {{news_ingest}}
                  UNION ALL SELECT 'tweet', post_time, content FROM {{tweet_ingest}}"""
    loaded = result.filter("origin <> 'stored'").select(
        "origin", "post_time", "content"
    )
    assert_matches_sql(loaded, source, expected_sql)
