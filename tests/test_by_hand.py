"""Test operators on small inputs against manually calculated results."""

import math

from pyspark.sql.functions import col, desc

from stormledger.operators import (
    classification,
    encoding,
    profile,
    rates,
    revisions,
    screening,
    validate,
    waiting,
)
from stormledger.operators.queues import gain_curve
from stormledger.plans.triage.outlook import expected_repair_demand
from stormledger.streaming.cases import stream_model_monitor
from tests.compare import assert_rows
from tests.invented import moment


def test_null_audit_and_column_profile(table):
    df = table(
        "x double, word string, full long",
        (0.0, "a", 1),
        (4.0, "a", 1),
        (math.nan, None, 1),
        (None, None, 2),
    )
    assert_rows(profile.null_audit(df), [("word", 2, 50.0, 1), ("x", 1, 25.0, 2)])
    assert_rows(
        profile.column_profile(df),
        [
            ("x", 1, "double", 4, 3, 1, 3, 1, 0.0, 4.0, 2.0),
            ("word", 2, "string", 4, 3, 2, 1, None, None, None, None),
            ("full", 3, "bigint", 4, 3, 0, 2, 0, 1.0, 2.0, 1.25),
        ],
    )


def test_label_encoding_and_class_weights(table):
    df = table("state string, label long", ("b", 1), ("Z", 0), (None, 0), ("b", 0))
    assert_rows(encoding.fit_label_encoding(df, "state").table, [("Z", 0), ("b", 1)])
    assert_rows(
        encoding.with_class_weights(df, "label").drop("state"),
        [(1, 2.0)] + [(0, 2 / 3)] * 3,
    )


def test_indicators_by_label(table):
    df = table(
        "label long, wet long, level long",
        (0, 1, 1),
        (0, 0, 0),
        (0, 0, 1),
        (1, 1, 5),
        (1, None, 2),
    )
    breakdown_df = rates.indicator_breakdown(
        df, "label", {"pct_wet": "wet"}, {"mean_level": "level"}
    )
    assert_rows(breakdown_df, [(0, 3, 33.3, 0.67), (1, 2, 100.0, 3.5)])
    assert_rows(
        rates.indicator_comparison(df, "label", {"Wet": "wet"}),
        [("Wet", 33.3, 100.0, 3.0)],
    )


def test_quantile_bands_assign_ties_to_same_band(table):
    counts_df = table("income long, n long", (10, 5), (20, 1), (30, 2), (40, 2))
    assert_rows(
        rates.quantile_bands(counts_df, "income", 5, "band"),
        [(10, 1), (20, 3), (30, 4), (40, 5)],
    )


def test_finds_missing_and_duplicate_keys(table):
    rows = [
        ("a", 1, 1),
        ("a", 1, 1),
        ("b", 1, 2),
        ("b", None, 2),
        ("c", 1, 1),
        (None, 0, 0),
    ]
    df = table("id string, x long, y long", *rows)
    mismatches_df = validate.find_key_mismatches(
        {"here": df, "there": table("id string", ("a",), ("c",), ("d",))}, "id"
    )
    assert_rows(
        mismatches_df,
        [("a", 2, 1, False, True), ("b", 2, 0, True, True), ("d", 0, 1, True, False)],
    )
    assert_rows(
        validate.find_duplicate_keys(df, "id"), [("a", 2, 1, ""), ("b", 2, 2, "x")]
    )


def test_rule_violations_and_missing_amounts(table):
    df = table(
        "wet long, cost double",
        (0, None),
        (0, None),
        (1, None),
        (7, None),
        (None, None),
        (0, 5.0),
        (1, 5.0),
    )
    rule = validate.ValidationRule("flag", ["wet"], lambda column: column.isin(0, 1))
    assert_rows(
        validate.count_rule_violations(df, [rule]), [("wet", "flag", 6, 1, False)]
    )
    assert_rows(
        validate.audit_missing_amounts(df, {"cost": "wet"}),
        [("wet", "cost", 5, 2, 1, 2, 1)],
    )


def test_feature_target_stats_and_distribution_drift(table):
    df = table("x long, same long, y long", (0, 1, 0), (1, 1, 0), (1, 1, 1), (2, 1, 1))
    stats_df = screening.feature_target_stats(
        df, ["x", "same"], {"mean_if_y": col("y") == 1}, {"with_y": col("y")}
    )
    assert_rows(stats_df, [("x", 1.5, math.sqrt(0.5)), ("same", 1.0, None)])
    drift_df = screening.distribution_drift(
        df, table("x long", (1,), (None,)), {"x": col("x")}
    )
    assert_rows(drift_df, [("x", 4, 0.5, 1)])


def test_calibration_curve_and_error_rates_by_segment(table):
    cases = [("a", 1, 1, 1.0), ("a", 0, 1, 0.5), ("b", 1, 0, 0.25), ("b", None, 0, 0.1)]
    df = table("area string, actual long, predicted long, chance double", *cases)
    calibration_df = classification.calibration_curve(df, "actual", "chance", bins=2)
    assert_rows(calibration_df, [(0, 1, 0.25, 1.0, 0.5625), (1, 2, 0.75, 0.5, 0.125)])
    assert_rows(
        classification.error_rates_by_segment(
            df, "actual", "predicted", {"area": col("area")}
        ),
        [
            ("area", "a", 2, 1, 0.5, 1.0, 0.0, 1.0, 0.0),
            ("area", "b", 1, 1, 0.0, 0.0, 1.0, None, 2.0),
        ],
    )


def test_wait_times_and_daily_backlog(table):
    cases = [
        ("a", moment(start), end and moment(end))
        for start, end in ((0, 0.5), (0, 3), (2, 3), (2, None))
    ]
    intervals_df = table(
        "area string, opened_at timestamp, closed_at timestamp", *cases
    )
    assert_rows(
        waiting.summarize_wait_times(intervals_df, "area"), [("a", 4, 3, 1.5, 1.0, 3.0)]
    )
    counts = [(2, 1, 1), (0, 0, 1), (2, 0, 3), (0, 2, 1)]
    assert_rows(
        waiting.daily_backlog(intervals_df, "area"),
        [("a", moment(day).date(), *counts[day]) for day in range(4)],
    )


def test_change_rates_between_first_and_last_versions(table):
    rows = [
        ("a", 1, None),
        ("a", 2, 5),
        ("b", 1, 3),
        ("b", 2, 9),
        ("b", 3, 3),
        ("c", 1, 1),
        ("c", 1, 1),
    ]
    versions_df = revisions.get_first_and_last_versions(
        table("id string, day long, x long", *rows), "id", ["day"], ["x"]
    )
    assert_rows(revisions.change_rates(versions_df, ["x"]), [("x", 2, 1, 1, 0, 0.5)])


def test_gain_curve_reports_cumulative_gain_per_step(table):
    cases_df = table("turn long, need long", (1, 0), (2, 1), (3, 0), (4, 1), (5, 1))
    curve_df = gain_curve(
        cases_df,
        {"first": ["turn"], "last": [desc("turn")]},
        {"found": col("need")},
        steps=2,
    )
    assert_rows(
        curve_df,
        [("first", 1, 3, 1), ("first", 2, 5, 3), ("last", 1, 3, 2), ("last", 2, 5, 3)],
    )


def test_model_monitor_uses_seven_day_sliding_window(spark, folder_of):
    cases = [
        {
            "case_id": 1,
            "registered_at": moment(0.9),
            "predicted_repairs": 1,
            "actual_repairs": 1,
        },
        {
            "case_id": 2,
            "registered_at": moment(6),
            "predicted_repairs": 0,
            "actual_repairs": 1,
        },
    ]
    window_metrics = (
        [(1, 1, 1, 1.0, 1.0)] * 6 + [(2, 1, 2, 0.5, 0.5)] + [(1, 0, 1, 0.0, 0.0)] * 6
    )
    expected = [
        (moment(day).date(), *metrics) for day, metrics in enumerate(window_metrics, -6)
    ]
    assert_rows(stream_model_monitor(spark, folder_of(scored_cases=cases)), expected)


def test_estimates_pending_demand_from_inspected_cases_with_similar_scores(
    spark, folder_of
):
    columns = ("state", "repair_probability", "actual_repairs", "actual_loss")
    inspected = [("AA", 0.91, 1, 900.0), ("AA", 0.99, 0, 0.0), ("AA", 0.1, 0, 0.0)]
    cases = [
        dict(zip(columns, case))
        for case in (*inspected, ("AA", 0.95), ("AA", 1.0), ("BB", 0.5))
    ]
    demand_df = expected_repair_demand(spark, folder_of(scored_cases=cases))
    assert_rows(demand_df, [(None, "AA", 2, 1.0, 900.0), (None, "BB", 1, 1 / 3, 300.0)])
