"""Tests for the column functions. The edge-case strings and dates are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone
from urllib.parse import quote_plus

from pyspark.sql.functions import col, lit, parse_json

from mentionlake.functions import text, times
from mentionlake.functions.json_values import json_field
from mentionlake.functions.measures import percent_change
from tests.build import NOON, make_df


def evaluate(spark, expr, values, data_type="string"):
    """Evaluate `expr` for each of `values`, supplied as column `x`."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expr).collect()]


def test_search_terms_are_form_encoded(spark):
    names = ["a b", "R&D*~+%/'", "É币 ", "_.-"]
    urls = evaluate(spark, text.search_url(lit("https://x.example?k=1"), "x"), names)
    assert urls == [f"https://x.example?k=1&q={quote_plus(name)}" for name in names]


def test_concat_null_handling(spark):
    assert evaluate(spark, text.concat_strict("x", lit("!")), ["a", None]) == [
        "a!",
        None,
    ]
    assert evaluate(
        spark, text.concat_null_as_empty(". ", "x", lit("b")), ["a", None]
    ) == ["a. b", ". b"]


def test_terms_are_runs_of_unicode_letters_and_digits(spark):
    terms = evaluate(
        spark, text.extract_lowercase_terms("x"), ["Über-coin's 2.0_币 🚀", "...", None]
    )
    assert terms == [["über", "coin", "s", "2", "0", "币"], [], []]


def test_tokens_strip_only_leading_and_trailing_ascii_punctuation(spark):
    tokens = evaluate(spark, text.tokens("x"), ["(isn't!) a -x- “so”\n?! ..ok"])
    assert tokens == [["isn't", "“so”", "ok"]]


def test_links_and_accounts_match_only_at_token_start(spark):
    content = ["https://a?x#y (https://b) https://a\tu/Ann_1, you/bob u/"]
    assert evaluate(spark, text.links("x"), content) == [["https://a?x#y", "https://a"]]
    assert evaluate(spark, text.links("x", strip_query=True), content) == [
        ["https://a"]
    ]
    assert evaluate(spark, text.extract_mentioned_accounts("x"), content) == [["Ann_1"]]


def test_only_valid_iso_dates_are_parsed(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "0001-01-01T00:00:00.1234567-11:30": datetime(1, 1, 1, 0, 0, 0, 123456),
    }
    invalid = [
        "",
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024-01-05\n",
        "2024-01-05 10:00:00",
    ]
    invalid += ["2024-01-05T25:00:00", "2024-01-05T10:00", "2024-01-05Z", None]
    parsed = evaluate(spark, times.parse_published(col("x")), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_instant_conversion_round_trips_in_session_time_zone_dst_gap(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 7),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    df = make_df(spark, "x timestamp_ntz", [(timestamp,) for timestamp in timestamps])
    instants_df = df.select(times.to_instant("x").alias("x"))
    assert [
        row[0] for row in instants_df.select(times.from_instant("x")).collect()
    ] == timestamps
    assert instants_df.selectExpr("unix_seconds(x)").first()[0] == int(
        timestamps[0].replace(tzinfo=UTC).timestamp()
    )


def test_calendar_helpers(spark):
    berlin_time = datetime(2024, 1, 31, 13, tzinfo=timezone(timedelta(hours=1)))
    df = spark.range(1).select(
        times.moment(berlin_time),
        times.week_start(times.moment(NOON)),
        times.date_spine(NOON, 2),
    )
    assert tuple(df.first()) == (
        NOON,
        date(2024, 1, 29),
        [date(2024, 1, 30), date(2024, 1, 31)],
    )


def test_json_default_applies_only_to_missing_keys(spark):
    documents = ['{"a": {"b": "x"}}', '{"a": {"b": null}}', '{"a": {}}', "{}"]
    field = json_field(parse_json("x"), "a.b", "string", default="none")
    assert evaluate(spark, field, documents) == ["x", None, "none", "none"]


def test_percent_change_is_zero_for_zero_or_null_baseline(spark):
    changes = evaluate(spark, percent_change(lit(-4), "x"), [2, 0, None, -4], "int")
    assert list(map(repr, changes)) == ["-300.0", "0.0", "0.0", "0.0"]
