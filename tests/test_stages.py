"""End-to-end tests of the four pipeline stages through the library API and the CLI."""

import math
from collections import Counter
from pathlib import Path

import pytest

from stormledger import catalog
from stormledger.cli import STREAMS, main
from stormledger.plans.cleaning.stage import (
    BASE_TABLE,
    MEDIANS_TABLE,
    CleaningSettings,
    clean_stage,
)
from stormledger.plans.features.matrix import join_household_tables
from stormledger.plans.reports.repairs import state_totals
from stormledger.plans.reports.stage import ANALYSED_TABLES, analysis_stage
from stormledger.plans.stages import run_all_stages, run_stages
from stormledger.plans.tables import ENTITY_COLUMNS, LABEL, read_table
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.intake import stored_scores
from tests.compare import assert_rows, physical_plan, to_sorted_rows
from tests.conftest import LARGE_SCALE_CONF, configured
from tests.invented import (
    SMALL_MODELS,
    archived_lines,
    export_lines,
    intake_messages,
    registrations,
    write_rows,
)

REGISTRATIONS = registrations(1500)
INSPECTED = [household for household in REGISTRATIONS if household["inspected"]]


class MidWriteCrashWarehouse(Warehouse):
    """A warehouse that fails partway through writing the table named by `stop_at`."""

    stop_at = None

    def replace(self, name, df, buckets=None):
        def fail_mid_write(path):
            df.limit(1).write.parquet(path)
            raise OSError("made-up failure")

        return (
            self.publish(name, fail_mid_write)
            if name == self.stop_at
            else super().replace(name, df, buckets)
        )


@pytest.fixture(scope="module")
def exports_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    (folder / "a.csv").write_text(
        "\n".join([*export_lines(REGISTRATIONS[:700]), "made-up junk"])
    )
    (folder / "b.csv").write_text("\n".join(export_lines(REGISTRATIONS[700:])))
    return str(folder)


@pytest.fixture(scope="module")
def finished(spark, exports_dir, tmp_path_factory):
    """Return a warehouse populated by running all stages through the CLI."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("finished")))
    options = "--buckets 3 --median-rank-error 0.01 --trees 4".split()
    command(warehouse, "run", "--input", exports_dir, *options)
    return warehouse


def command(warehouse, *arguments):
    assert main(["--quiet", *arguments, "--warehouse", warehouse.root.path]) == 0


def test_pipeline_reconciles_row_counts_and_meets_model_thresholds(spark, folder_of):
    duplicate = next(household for household in INSPECTED if household["rpfvl"])
    edge_cases = [
        duplicate,
        {**duplicate, "id": "a", "own_rent": "Unknown"},
        {**duplicate, "id": "b", "destroyed": None},
    ]
    files = {
        "a.csv": export_lines(REGISTRATIONS),
        "b.csv": [*export_lines(edge_cases), "", '1,"made-up cut'],
    }
    summary = run_all_stages(
        spark, folder_of(registration_lines=archived_lines(files)), SMALL_MODELS
    ).first()
    complete_count = len(INSPECTED) - 1 + 2**3
    loss_count = sum(bool(row["rpfvl"]) for row in INSPECTED) - 1 + 2**3
    assert summary[:5] == (
        len(REGISTRATIONS) + 3,
        len(INSPECTED) + 3,
        complete_count + 1,
        complete_count,
        loss_count,
    )
    assert summary.accuracy > summary.majority_accuracy + 0.1 and summary.r2_log > 0.8


@pytest.mark.parametrize(
    "stage, missing",
    [
        ("clean", "registrations"),
        ("analyze", "registrants"),
        ("train", "ml_features.csv"),
    ],
)
def test_stage_error_names_missing_input(warehouse, stage, missing):
    with pytest.raises(FileNotFoundError, match=missing):
        run_stages(warehouse, [stage])


def test_clean_stage_resumes_after_write_failures(
    spark, warehouse, folder_of, tmp_path
):
    raw_df = read_table(
        spark, folder_of(registrations=REGISTRATIONS[:60]), "registrations"
    )
    expected_tables = clean_stage(raw_df, Warehouse(spark, str(tmp_path / "unbroken")))
    for stop_at in (MEDIANS_TABLE, BASE_TABLE, "assistance_outcomes"):
        failing_warehouse = MidWriteCrashWarehouse(
            spark, warehouse.root.path, warehouse.run_id
        )
        failing_warehouse.stop_at = stop_at
        with pytest.raises(OSError, match="made-up failure"):
            clean_stage(raw_df, failing_warehouse)
        assert not warehouse.has(stop_at)
    committed_path = warehouse.path(BASE_TABLE)
    for name, table in clean_stage(raw_df, warehouse).items():
        assert_rows(table, to_sorted_rows(expected_tables[name]))
    assert warehouse.path(BASE_TABLE) == committed_path


def test_hot_key_is_stored_separately_and_other_keys_stay_bucketed(
    spark, warehouse, folder_of, as_if_huge
):
    raw_df = read_table(
        spark,
        folder_of(registrations=[INSPECTED[0]] * 30 + INSPECTED[1:41]),
        "registrations",
    )
    assert (
        clean_stage(raw_df, warehouse, CleaningSettings(buckets=2))["locations"].count()
        == 70
    )
    bucketed_tables, hot_key_tables = parts = warehouse.read_alike(ANALYSED_TABLES)
    assert hot_key_tables["locations"].count() == 30
    assert "Exchange" not in physical_plan(join_household_tables(**bucketed_tables))
    counts_df = (
        analysis_stage(parts, warehouse)
        .filter("report IN ('tenure', 'features')")
        .groupBy("report")
        .sum("n")
    )
    assert_rows(counts_df, [("tenure", 30**2 + 40), ("features", 30**3 + 40)])


def test_run_writes_tables_exports_and_reports(finished):
    assert_rows(finished.read("reports/raw_shape"), [(len(REGISTRATIONS), 42)])
    assert_rows(
        finished.read("reports/cleaning"),
        [(len(INSPECTED), len(REGISTRATIONS) - len(INSPECTED))],
    )
    assert_rows(finished.read("reports/validation").select("passed"), [(True,)] * 11)
    household_count = len(INSPECTED)
    loss_count = sum(bool(row["rpfvl"]) for row in INSPECTED)
    scores = finished.read("reports/model_scores").first()
    assert scores[:4] == (
        household_count,
        math.ceil(household_count / 5),
        loss_count,
        math.ceil(loss_count / 5),
    )
    assert all(
        Path(finished.exported(name)).exists()
        for name in (*ENTITY_COLUMNS, "ml_features")
    )
    expected_counts = {
        "raw_columns": 42,
        "raw_preview": 42,
        "damage_type_breakdown": 2,
        "damage_type_comparison": 4,
        "income_density_histogram": 120,
        "income_median_by_label": 2,
        "repair_rate_by_tenure": 2,
        "class_balance": 2,
        "classification_report": 5,
        "confusion_matrix": 4,
        "feature_importance": 15,
        "predicted_vs_actual": math.ceil(loss_count / 5),
        "header_faults": 0,
    }
    assert {
        name: finished.read(f"reports/{name}").count() for name in expected_counts
    } == expected_counts


def test_reports_on_bucketed_tables_shuffle_only_for_aggregation(spark, finished):
    with configured(spark, LARGE_SCALE_CONF):
        plan = physical_plan(
            state_totals(finished.read("damage_assessment"), finished.read("locations"))
        )
    assert "hashpartitioning(state" in plan and "hashpartitioning(id" not in plan


def test_skipped_lines_can_be_quarantined(finished, exports_dir):
    command(finished, "quarantine", "--input", exports_dir)
    rejected_df = finished.read("rejected_lines").drop("file_name")
    assert_rows(rejected_df, [(702, "bad_value", "disaster_number", "made-up junk")])


def test_merge_quarantines_null_key_and_unmatched_events(finished, tmp_path):
    messages = intake_messages(
        [{"id": REGISTRATIONS[0]["id"], LABEL: 1}, {"id": "new"}, {"id": None}]
    )
    for feed in ("intake_events", "inspection_events"):
        write_rows(tmp_path / feed, feed, messages)
        command(finished, "merge", feed, "--input", str(tmp_path / feed))
    origins = Counter(row.origin for row in finished.read("applications").collect())
    assert origins == {"kept": len(REGISTRATIONS) - 1, "updated": 1, "inserted": 1}
    assert_rows(finished.read("applications_without_id").select("event_id"), [(2,)])
    assert_rows(
        finished.read("visits_without_registration").select("event_id"), [(1,), (2,)]
    )


def test_refresh_and_retrain_include_new_events(finished, warehouse, tmp_path):
    warehouse.replace("registrations", finished.read("registrations"))
    new_events = intake_messages(
        [{**household, "id": f"new-{household['id']}"} for household in INSPECTED[:20]]
    )
    for feed in ("intake_events", "inspection_events"):
        write_rows(tmp_path / feed, feed, new_events)
    feed_args = [
        "--applications",
        str(tmp_path / "intake_events"),
        "--visits",
        str(tmp_path / "inspection_events"),
    ]
    command(warehouse, "retrain", *feed_args, "--trees", "2")
    command(warehouse, "refresh", *feed_args)
    assert_rows(
        warehouse.read("reports/scorer_comparison").select("test_rows"), [(4,), (4,)]
    )
    assert warehouse.read("locations").count() == len(INSPECTED) + 20


def test_published_scorer_serves_triage_batch_and_streaming(finished, tmp_path, capsys):
    write_rows(
        tmp_path / "first.parquet",
        "intake_events",
        intake_messages(registrations(20, seed=3)),
    )
    command(finished, "triage", "--trees", "3")
    command(finished, "score", "--input", str(tmp_path))
    command(finished, "stream", "scores", "--inbox", str(tmp_path))
    assert finished.read("inspection_queue").count() == len(REGISTRATIONS) - len(
        INSPECTED
    )
    command(finished, "show", "intake_scores")
    assert "home-3-00019" in capsys.readouterr().out
    streamed_df = stored_scores(finished)
    assert_rows(
        streamed_df,
        to_sorted_rows(finished.read("application_scores").select(streamed_df.columns)),
    )


@pytest.mark.parametrize(
    "stream, tables",
    [
        ("exports", ["ingested_registrations", "ingest_ledger"]),
        ("daily-intake", ["daily_intake"]),
        ("applications", ["current_applications"]),
        ("inspections", ["clean_inspections", "quarantined_inspections"]),
        ("repair-rates", ["repair_rates"]),
        ("matches", ["visit_matches"]),
        ("triage-queue", ["triage_queue"]),
        ("monitor", ["model_monitor"]),
    ],
)
def test_show_displays_stream_output_tables(
    warehouse, exports_dir, awkward_dir, capsys, stream, tables
):
    _, feeds = STREAMS[stream]
    input_dirs = [
        f"{awkward_dir}/{feed}.parquet" if feed else exports_dir for feed in feeds
    ]
    command(warehouse, "stream", stream, "--inbox", *input_dirs)
    for name in tables:
        command(warehouse, "show", name, "--rows", "1")
        assert "only showing top 1 row" in capsys.readouterr().out


def test_show_list_and_job_commands(spark, finished, features_dir, tmp_path, capsys):
    command(finished, "show", "reports/repair_rate_by_tenure")
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert "Owner" in stdout and all(name in stdout for name in catalog.discover_jobs())
    assert (
        main(
            [
                "--quiet",
                "job",
                "class_balance",
                "--data",
                features_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("target"), [(0,), (1,)]
    )


def test_missing_input_exits_with_error_message(warehouse, tmp_path, caplog):
    assert (
        main(
            [
                "--quiet",
                "run",
                "--input",
                str(tmp_path / "nowhere"),
                "--warehouse",
                warehouse.root.path,
            ]
        )
        == 1
    )
    assert "nowhere does not exist" in caplog.text


@pytest.mark.parametrize(
    "arguments", [["run"], ["stream", "matches", "--inbox", "only-one"]]
)
def test_incomplete_arguments_raise_usage_error(warehouse, arguments):
    with pytest.raises(SystemExit, match="2"):
        command(warehouse, *arguments)
