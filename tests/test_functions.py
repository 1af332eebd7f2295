"""Test column expressions against hand-computed values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from furlong.functions import dates, numeric, racing, text


def evaluate(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"n int, x {data_type}")
    return [row[1] for row in sorted(df.select("n", function(F.col("x"))).collect())]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.tokens, {" a\tb　c\r": ["a", "b", "c"], " ": [], None: None}),
        (
            text.to_integer,
            {"+7": 7, "-007": -7, "1234567890": None, "1.0": None, "７": None},
        ),
        (
            text.to_decimal,
            {"52": 52.0, "52.5": 52.5, "52.": None, "-1": None, "NaN": None},
        ),
        (
            text.to_date,
            {
                "2019/1/5": date(2019, 1, 5),
                "2020/02/29": date(2020, 2, 29),
                "2019/02/29": None,
                "0000/01/01": None,
                "2019-01-05": None,
            },
        ),
        (
            text.report_text,
            {
                '<pre id="a">x\n&amp;</pre><pre>y</pre>': "x\n&amp;",
                "<pre></pre>": "",
                "<pre>open": "<pre>open",
                "<PRE>x</PRE>": "<PRE>x</PRE>",
                "<prefix>x</pre>": "<prefix>x</pre>",
            },
        ),
        (
            racing.record_seconds,
            {"1:27.3": 87.3, "1:27.35": 90.5, "59.8": None, "1:27.3\n": None},
        ),
        (
            racing.is_graded,
            {"국5": True, "국10": True, "5": False, "국미": False, "국산4": False},
        ),
        (racing.grade_digit, {"국5": 5, "국10": 0, "국미": None}),
    ],
)
def test_parses_report_values(spark, function, cases):
    assert evaluate(spark, function, list(cases)) == list(cases.values())


def test_course_condition_buckets(spark):
    humidity = [None, -1, 0, 4, 5, 19, 20, 99]
    expected = [None, None, 1, 1, 2, 4, 5, 5]
    assert evaluate(spark, racing.course_condition, humidity, "int") == expected


def test_null_finish_position_is_not_a_win(spark):
    def build_labels(position):
        return F.array(*racing.outcome_labels(position).values())

    actual = evaluate(spark, build_labels, [None, 0, 1, 3, 4], "int")
    assert actual == [[0, 0, 0], [0, 1, 1], [1, 1, 1], [0, 0, 1], [0, 0, 0]]


def test_unknown_category_sets_no_flags(spark):
    def one_hot_encode(value):
        return F.array(*racing.category_flags(value, racing.SEX_FLAGS).values())

    assert evaluate(spark, one_hot_encode, ["암", "?", None]) == [
        [0, 1, 0],
        [0, 0, 0],
        [0, 0, 0],
    ]


def test_week_round_starts_on_thursday(spark):
    days = [date(2018, 8, 8), date(2018, 8, 9), date(2018, 8, 12), date(2023, 12, 31)]
    assert evaluate(spark, dates.week_round, days, "date") == [-1, 0, 0, 281]


def test_age_is_clamped_to_zero_but_career_days_can_be_negative(spark):
    today = F.lit(date(2019, 7, 4))
    start_dates = [date(2015, 7, 4), date(2019, 7, 11), None]
    assert evaluate(
        spark, lambda day: dates.age_days(today, day), start_dates, "date"
    ) == [1461, 0, None]
    assert (
        evaluate(spark, lambda day: dates.career_days(today, day), start_dates, "date")[
            1
        ]
        == -7
    )


def test_handles_null_and_non_finite_numbers(spark):
    df = spark.createDataFrame(
        [(4.0,), (None,), (math.nan,), (-math.inf,)], "`a b` double"
    )
    field = df.schema[0]
    actual_df = df.select(
        numeric.finite_or_null(field),
        numeric.finite_or_zero(field),
        numeric.rescaled(field, 2.0, 6.0),
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        (4, 4, 0.5),
        *[(None, 0, 0)] * 3,
    ]
