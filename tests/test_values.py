"""Test field parsing, dataset splitting and majority voting."""

import math
import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import array, lit

from fieldmark.frames import create_local_df
from fieldmark.functions import lines, metrics, sampling, values, votes
from fieldmark.layout import FEATURES
from fieldmark.operators.examples import parse_features, with_split
from fieldmark.session import settings
from tests.awkward import FIELD_TEXTS


def evaluate(spark, expression, rows, schema="a string"):
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def parse_reference_value(text, fill_value):
    text = (text or "").strip(values.TRIM_CHARS)
    if text in ("", "?", "X"):
        return fill_value
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else math.nan


@pytest.mark.parametrize(
    ("ansi", "missing"), [("true", 0.0), ("true", None), ("false", 0.0)]
)
def test_feature_parsing_matches_reference(spark, ansi, missing):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices("0123..--+eE?X fd,", k=rng.randint(1, 4)))
        for _ in range(2000)
    ]
    rows = []
    for i, text in enumerate(FIELD_TEXTS + fuzz_texts):
        rows.append(["1.5", "?"] * (len(FEATURES) // 2))
        rows[-1][i % len(FEATURES)] = text
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = create_local_df(
            spark, zip(rows), "feature_texts array<string>"
        ).repartition(2)
        parsed = parse_features(raw_df, missing).collect()
    assert len(parsed) == len(rows)
    for row in parsed:
        assert repr(row.features) == repr(
            [parse_reference_value(t, missing) for t in row.feature_texts]
        )


def test_presence_label_requires_plain_integer_count(spark):
    cases = {"3": 1, "+2": 1, "007": 1, "0": 0, "-1": 0, "2147483647": 1}
    cases |= dict.fromkeys(
        ["X", "?", "", " 4", "4\n", "3.0", "2147483648", "٣", ":", None]
    )
    assert evaluate(spark, values.presence_label("a"), zip(cases)) == list(
        cases.values()
    )


def test_parse_int_accepts_only_integral_values_in_range(spark):
    cases = {
        "03": 3,
        " 3.0 ": 3,
        "1e2": 100,
        "-7": -7,
        "8.4": None,
        "3e10": None,
        "3d": None,
    }
    assert evaluate(spark, values.parse_int("a"), zip(cases)) == list(cases.values())


def test_date_parsing_handles_leap_years_and_out_of_range_values(spark):
    cases = {("2012", "366"): date(2012, 12, 31), ("2013.0", " 32"): date(2013, 2, 1)}
    cases |= dict.fromkeys(
        [("2013", "366"), ("1900", "366"), ("1899", "1"), ("2012", "0")]
    )
    cases |= dict.fromkeys([("?", "1"), ("2012", None), ("999999999", "1")])
    actual = evaluate(
        spark, values.parse_observation_date("a", "b"), cases, "a string, b string"
    )
    assert actual == list(cases.values())


def test_result_fields_drop_whitespace_and_trailing_empty_fields(spark):
    cases = {
        "S 1 ,\t1\r": ["S1", "1"],
        "S1,1,,": ["S1", "1"],
        ",1": ["", "1"],
        "S1,": ["S1"],
        "S1,,1": ["S1", "", "1"],
        "S1,\xa01": ["S1", "\xa01"],
        ", ,": [],
        None: [],
    }
    assert evaluate(spark, lines.result_fields("a"), zip(cases)) == list(cases.values())


def test_event_hash_and_fold_match_known_values(spark):
    hash_and_fold = array(sampling.event_hash("a", "split"), sampling.fold_id("a"))
    assert evaluate(spark, hash_and_fold, [["S1"]]) == [[1938541507, 0]]


def test_split_is_balanced_and_depends_only_on_id_and_seed(spark):
    events_df = spark.range(20_000).selectExpr("concat('S', id) AS sampling_event_id")
    fold_sizes = dict(with_split(events_df).groupBy("fold").count().collect())
    assert fold_sizes == pytest.approx(
        dict.fromkeys([None, 0, 1, 2, 3], 4000), rel=0.05
    )
    assert (
        with_split(events_df).exceptAll(with_split(events_df.repartition(7))).isEmpty()
    )
    assert not with_split(events_df).exceptAll(with_split(events_df, seed=7)).isEmpty()


def test_majority_vote_predicts_present_on_tie_and_absent_without_votes(spark):
    mean_and_majority = array(
        votes.mean_vote("yes", "voters"), votes.majority_vote("yes", "voters")
    )
    vote_counts = [(1, 4), (2, 4), (3, 4), (0, 0), (None, 0)]
    expected = [[0.25, 0], [0.5, 1], [0.75, 1], [0, 0], [0, 0]]
    assert (
        evaluate(spark, mean_and_majority, vote_counts, "yes int, voters int")
        == expected
    )


def test_accuracy_report_rounds_half_up(spark):
    cases = {
        (22, 25): "Accuracy= 0.880000",
        (1, 128): "Accuracy= 0.007813",
        (1, 2_000_000): "Accuracy= 0.000001",
        (0, 3): "Accuracy= 0.000000",
        (10**13, 10**13): "Accuracy= 1.000000",
        (0, 0): None,
    }
    actual = evaluate(
        spark, metrics.accuracy_report("a", "b"), cases, "a bigint, b bigint"
    )
    assert actual == list(cases.values())


def test_sigmoid_and_log_loss_stay_finite_for_extreme_scores(spark):
    sigmoid_and_loss = array(metrics.sigmoid("a"), metrics.log_loss("a", lit(1)))
    assert evaluate(spark, sigmoid_and_loss, [[1e6], [-1e6]], "a double") == [
        [1, 0],
        [0, 1e6],
    ]
