"""Tests for name matching and date parsing."""

import unicodedata
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderstar.functions.dates import (
    Calendar,
    date_key,
    from_date_key,
    to_date_key,
    parse_day,
)
from orderstar.functions.text import match_key, match_key_of, matches_any
from orderstar.star.dimensions import date_spine, dim_date
from tests.support import collect_rows, settings


def evaluate_expression(spark, expression, texts):
    df = spark.range(1).select(
        F.explode(F.split(F.lit("|".join(texts)), r"\|")).alias("text")
    )
    return [value for (value,) in df.select(expression("text")).collect()]


@pytest.mark.parametrize(
    "one, other, is_same",
    [
        ("Télumbra", "TELUMBRA", True),
        ("Télumbra", unicodedata.normalize("NFD", "télumbra"), True),
        ("İzmir", "izmir", True),
        ("ΆΡΓΟΣ", "αργοσ", True),
        ("Орёл", "ОРЕЛ", True),
        ("Télumbra", "Télumbra ", False),
        ("Sea freight", "Seafreight", False),
        ("कुल", "कल", False),
        ("東京", "京都", False),
    ],
)
def test_match_key_ignores_only_case_and_accents(spark, one, other, is_same):
    keys = evaluate_expression(spark, match_key, [one, other])
    assert (len(set(keys)) == 1) == is_same
    assert keys == [match_key_of(one), match_key_of(other)]


def test_match_key_strips_composed_and_decomposed_accents(spark):
    letters = map(chr, range(0xC0, 0x2200))
    decomposed = {letter: unicodedata.normalize("NFD", letter) for letter in letters}
    accented = {
        letter: parts
        for letter, parts in decomposed.items()
        if letter.isalpha() and len(parts) > 1 and "\u0300" <= parts[1] <= "\u036f"
    }
    base_keys = evaluate_expression(
        spark, match_key, [parts[0] for parts in accented.values()]
    )
    assert len(base_keys) > 700
    assert evaluate_expression(spark, match_key, accented) == base_keys
    assert evaluate_expression(spark, match_key, accented.values()) == base_keys
    assert [match_key_of(letter) for letter in accented] == base_keys


def test_null_matches_nothing(spark):
    null_name_df = spark.sql("SELECT string(NULL) AS name")
    assert collect_rows(
        null_name_df.select(match_key("name"), matches_any("name", ""))
    ) == [(None, False)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_day_accepts_only_valid_timestamps(spark, ansi):
    texts = [
        f"{month}/{day}/{year} {time}"
        for year in ("0000", "1900", "2000", "2015", "2016", "9999")
        for month in [*range(14), "02"]
        for day in (0, "01", 9, 28, 29, 30, 31, 32)
        for time in ("0:00", "09:05", "23:59", "24:00", "1:60")
    ]

    def parse_with_strptime(text):
        try:
            return datetime.strptime(text, "%m/%d/%Y %H:%M").date()
        except ValueError:
            return None

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, parse_day, texts) == [
            parse_with_strptime(text) for text in texts
        ]


def test_parse_day_returns_null_for_unsupported_formats(spark):
    texts = [
        "",
        "1/5/16 3:07",
        "1/5/2016",
        "1/5/2016 3:7",
        "1/5/2016 3:07:00",
        "2016-01-05 3:07",
    ]
    texts += [" 1/5/2016 3:07", "1/5/2016 3:07\n", "1/5/2016  3:07"]
    texts += ["001/5/2016 3:07", "１/5/2016 3:07"]
    assert set(evaluate_expression(spark, parse_day, texts)) == {None}


def test_dim_date_matches_python_dates_regardless_of_time_zone(spark):
    calendar = Calendar(date(2011, 12, 25), date(2013, 1, 5))
    days = [calendar.start + timedelta(offset) for offset in range(calendar.day_count)]
    # This time zone skipped 30 December 2011.
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        dim_date_df = dim_date(date_spine(spark, calendar))
        assert collect_rows(
            dim_date_df.select(from_date_key("date_key"), date_key("full_date"))
        ) == [(day, to_date_key(day)) for day in days]
        assert collect_rows(
            dim_date_df, "year_month", "month_name_val", "weekday_name", "is_weekend"
        ) == [
            (f"{day:%Y-%m}", f"{day:%B}", f"{day:%A}", day.weekday() >= 5)
            for day in days
        ]


def test_calendar_allows_single_day_and_rejects_start_after_end(spark):
    day = date(2016, 2, 29)
    assert collect_rows(date_spine(spark, Calendar(day, day))) == [(day,)]
    with pytest.raises(ValueError, match="after its end"):
        Calendar(day, day - timedelta(1))
