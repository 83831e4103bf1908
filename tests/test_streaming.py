"""Tests for streaming jobs under restarts, crashes, redeliveries and late-arriving events."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stormledger.plans.tables import LABEL, SCHEMAS, STATE, build_schema
from stormledger.session import run_concurrently
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming import cases, exports, inspections, intake, matching
from stormledger.streaming.deliveries import batched_stream_reader
from stormledger.streaming.sinks import COMPACTION_INTERVAL, BatchLog, KeyedTable, drain
from tests.compare import assert_rows, stages_run
from tests.conftest import configured
from tests.invented import export_lines, moment, write_rows


class PostWriteCrashWarehouse(Warehouse):
    """A warehouse that fails after `writes_left` writes, before the micro-batch is committed."""

    writes_left = 0

    def publish(self, name, write):
        path = super().publish(name, write)
        self.writes_left -= 1
        if self.writes_left == 0:
            raise OSError("made-up crash")
        return path


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes events to each feed and runs the job as if restarted, optionally after a crash."""

    def run(job, crash_after=0, **feeds):
        for feed, rows in feeds.items():
            write_rows(
                tmp_path / feed / f"{len(list(tmp_path.glob(f'{feed}/*')))}.parquet",
                feed,
                rows,
            )
        streams = [
            spark.readStream.schema(SCHEMAS[feed]).parquet(str(tmp_path / feed))
            for feed in feeds
        ]
        if crash_after:
            failing_warehouse = PostWriteCrashWarehouse(spark, warehouse.root.path)
            failing_warehouse.writes_left = crash_after
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                drain(job(*streams, failing_warehouse))
        drain(job(*streams, Warehouse(spark, warehouse.root.path)))

    return run


def application(event_id, household_id, day, **fields):
    submitted_at = None if day is None else moment(day)
    return {
        "event_id": event_id,
        "id": household_id,
        "submitted_at": submitted_at,
        "received_at": moment(2),
        **fields,
    }


def make_inspection_event(event_id, household_id, day, label=1, state="AA"):
    return {
        "event_id": event_id,
        "id": household_id,
        "inspected_at": moment(day),
        LABEL: label,
        STATE: state,
    }


def test_out_of_order_application_does_not_overwrite_newer_version(deliver, warehouse):
    latest_event = application(5, "a", 3, gross_income=None)
    deliver(
        intake.track_applications,
        intake_events=[
            latest_event,
            application(6, None, 3),
            application(7, "b", None),
        ],
    )
    late_events = [
        application(8, "a", 1, gross_income=100),
        latest_event,
        application(1, "b", 0, gross_income=200),
    ]
    deliver(intake.track_applications, crash_after=1, intake_events=late_events)
    assert_rows(
        intake.current_applications(warehouse)
        .read()
        .select("id", "event_id", "gross_income", "versions"),
        [("a", 5, None, 2), ("b", 1, 200, 2)],
    )


def test_late_events_are_counted_by_event_date(deliver, warehouse):
    deliver(intake.count_daily_intake, intake_events=[application(1, "a", 1)])
    assert_rows(
        warehouse.read(intake.DAILY_INTAKE), [(moment(1).date(), None, 1, 1, 0)]
    )
    deliver(
        intake.count_daily_intake,
        crash_after=1,
        intake_events=[application(1, "a", 1), application(2, "b", -90)],
    )
    assert_rows(
        warehouse.read(intake.DAILY_INTAKE),
        [(moment(1).date(), None, 1, 1, 0), (moment(-90).date(), None, 1, 1, 1)],
    )


def test_redeliveries_are_deduplicated_before_shuffle(spark, warehouse, tmp_path):
    write_rows(
        tmp_path / "inbox" / "storm.parquet",
        "inspection_events",
        [make_inspection_event(1, "a", 1)] * 30_000,
    )
    reports_df = spark.readStream.schema(SCHEMAS["inspection_events"]).parquet(
        str(tmp_path / "inbox")
    )
    query = (
        inspections.clean_inspections(reports_df, warehouse)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    plan = query._jsq.streamingQuery().lastExecution().executedPlan()
    assert not re.search("Python|Arrow|Pandas", plan.toString())
    while plan.nodeName() != "Exchange":
        plan = plan.children().head()
    assert 0 < plan.metrics().apply("shuffleRecordsWritten").value() < 10
    assert inspections.clean_reports(warehouse).count() == 1


def test_invalid_reports_are_quarantined_once(deliver, warehouse):
    reports = [
        make_inspection_event(1, "a", 1),
        make_inspection_event(2, None, 1),
        make_inspection_event(3, "c", 1, label=None),
        make_inspection_event(4, "d", 1, state=None),
    ]
    deliver(inspections.clean_inspections, inspection_events=reports[:3])
    deliver(inspections.clean_inspections, inspection_events=reports)
    assert_rows(
        inspections.clean_reports(warehouse).select("event_id", "rpfvl", "destroyed"),
        [(1, 0.0, None)],
    )
    assert_rows(
        inspections.quarantined_reports(warehouse).select("event_id", "reason"),
        [(2, "no_id"), (3, "no_label"), (4, "no_state")],
    )


@pytest.mark.parametrize("crash_after", [1, 2, 3])
def test_reinspection_retracts_previous_result(deliver, warehouse, crash_after):
    deliver(
        inspections.track_repair_rates,
        inspection_events=[
            make_inspection_event(1, "a", 5, 1, "AA"),
            make_inspection_event(2, "b", 5, 1, "BB"),
        ],
    )
    second_batch = [
        make_inspection_event(3, "a", 6, 0, "BB"),
        make_inspection_event(4, "b", 4, 0, "CC"),
        make_inspection_event(1, "a", 5, 1, "AA"),
    ]
    deliver(inspections.track_repair_rates, crash_after, inspection_events=second_batch)
    assert_rows(inspections.read_repair_rates(warehouse), [("BB", 2, 1, 50.0, False)])


def test_visits_match_within_thirty_days_regardless_of_arrival_order(
    deliver, warehouse
):
    def read_matches():
        return matching.current_matches(warehouse).select(
            "intake_event_id", "inspection_event_id"
        )

    early_visits = [
        make_inspection_event(11, "a", 10),
        make_inspection_event(12, "a", 40),
        make_inspection_event(13, "a", 40.001),
        make_inspection_event(14, "a", 9.999),
    ]
    deliver(
        matching.match_visits,
        intake_events=[application(2, "b", 0)],
        inspection_events=early_visits,
    )
    assert_rows(read_matches(), [(2, None)])
    applications = [
        application(1, "a", 10),
        application(2, "b", 0),
        application(3, "c", 0),
    ]
    deliver(
        matching.match_visits,
        2,
        intake_events=applications,
        inspection_events=[make_inspection_event(15, "b", 30), early_visits[0]],
    )
    assert_rows(read_matches(), [(1, 11), (1, 12), (2, 15), (3, None)])


def test_higher_priority_case_evicts_last_case_from_full_queue(deliver, warehouse):
    full_queue = [
        {"case_id": case_id, "repair_probability": 0.5}
        for case_id in range(1, cases.QUEUE_LENGTH + 1)
    ]
    deliver(cases.maintain_triage_queue, scored_cases=full_queue)
    deliver(
        cases.maintain_triage_queue,
        crash_after=1,
        scored_cases=[{"case_id": 999, "repair_probability": 0.6}],
    )
    expected = [
        (999, 1),
        *((case_id, case_id + 1) for case_id in range(1, cases.QUEUE_LENGTH)),
    ]
    assert_rows(
        warehouse.read(cases.TRIAGE_QUEUE).select("case_id", "priority"), expected
    )


def test_each_export_is_ingested_exactly_once(deliver, warehouse, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    (input_dir / "a.csv").write_text(
        "\n".join([*export_lines([{"id": "a"}, {"inspected": 0}]), "", "made-up junk"])
    )
    deliver(
        lambda job_warehouse: exports.ingest_exports(str(input_dir), job_warehouse),
        crash_after=1,
    )
    (input_dir / "b.csv").write_text("\n".join(export_lines([])))
    deliver(lambda job_warehouse: exports.ingest_exports(str(input_dir), job_warehouse))
    ledger = {
        Path(row.file_name).name: row[1:]
        for row in exports.ingest_ledger(warehouse).read().collect()
    }
    assert ledger == {"a.csv": (4, 2, 2, 1), "b.csv": (0, 0, 0, 0)}
    assert_rows(
        exports.ingested_record_log(warehouse).read().select("id"), [("a",), (None,)]
    )


def test_keyed_table_compaction_preserves_every_version(warehouse, table):
    keyed_table = KeyedTable(
        warehouse, "homes", build_schema(("id", "event_id")), "id", fold_every=2
    )
    states = [{}]
    for batch_id, households in enumerate(["ab", "bc", "a", "d", "b"]):
        keyed_table.add(
            table(
                "id string, event_id long",
                *((household, batch_id) for household in households),
            ),
            batch_id,
        )
        states.append(states[-1] | dict.fromkeys(households, batch_id))
    assert len(list(Path(warehouse.root.path, "homes").glob("*-snapshot"))) == 2
    for before_batch_id, state in enumerate(states):
        assert_rows(keyed_table.read(before_batch_id), list(state.items()))


def test_batch_log_lookups_stay_bounded_as_history_grows(spark, tmp_path):
    class LookupCountingWarehouse(Warehouse):
        looked_for = 0

        def find(self, name):
            self.looked_for += 1
            return super().find(name)

    warehouse = LookupCountingWarehouse(spark, str(tmp_path))
    log = BatchLog(
        warehouse, "messages", build_schema(("event_id",)), COMPACTION_INTERVAL
    )
    for batch_id in range(60):
        warehouse.looked_for = 0
        log.add(
            spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("event_id"),
            batch_id,
        )
        assert (
            len(log.read(before=batch_id).inputFiles()) <= 9
            and warehouse.looked_for <= 12
        )
    assert_rows(log.read(), list(zip(range(60))))


def test_backlog_micro_batches_read_compacted_history(spark, warehouse, tmp_path):
    for day in range(6):
        visits = [
            make_inspection_event(2 * day, str(day), day, 0),
            make_inspection_event(2 * day + 1, str(day - 5), day, 1),
        ]
        feeds = {
            "intake_events": [application(day, str(day), day)],
            "inspection_events": visits,
        }
        for feed, rows in feeds.items():
            write_rows(tmp_path / feed / f"{day}.parquet", feed, rows)
    applications, visits = (
        batched_stream_reader(spark, 1)
        .schema(SCHEMAS[feed])
        .parquet(str(tmp_path / feed))
        for feed in feeds
    )
    jobs = [
        inspections.track_repair_rates(visits, warehouse),
        matching.match_visits(applications, visits, warehouse),
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        run_concurrently(spark, [partial(drain, job) for job in jobs])

    assert len(list(Path(warehouse.root.path).glob("*/*-snapshot"))) == len(jobs)
    assert matching.current_matches(warehouse).count() == 7
    assert inspections.read_repair_rates(warehouse).first()[:3] == ("AA", 11, 6)


def test_monitor_memory_per_task_does_not_grow_with_partition_count(spark, folder_of):
    scored_cases = [
        {"case_id": day, "registered_at": moment(day), "predicted_repairs": 1}
        for day in range(60)
    ]
    folder = folder_of(scored_cases=scored_cases)
    memory_peaks = []
    for num_partitions in ("2", "8"):
        with configured(
            spark, {"spark.sql.shuffle.partitions": num_partitions}
        ), stages_run(spark) as stages:
            assert cases.stream_model_monitor(spark, folder).count() == 66
        memory_peaks.append(
            max(
                stage.peakExecutionMemory() / max(stage.numTasks(), 1)
                for stage in stages
            )
        )
    assert memory_peaks[1] < 1.5 * memory_peaks[0]
