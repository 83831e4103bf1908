"""Tests for jobs that train on and process the event feeds. All household data is synthetic."""

import math
import statistics

import pytest

from stormledger.operators import merge
from stormledger.plans.cleaning.refresh import apply_event_batch
from stormledger.plans.features.history import write_training_set
from stormledger.plans.ingest import updates
from stormledger.plans.ingest.load import RAW_TABLE
from stormledger.plans.tables import LABEL, read_table, read_tables
from stormledger.plans.triage.retraining import (
    SERVING_SCORER_PATH,
    comparison_scorer_path,
    promote_better_scorer,
    retrain_and_promote,
)
from stormledger.plans.triage.scoring import ApplicationScorer
from stormledger.session import BROADCAST_BYTES
from stormledger.streaming.worklist import stream_inspection_worklist
from tests.compare import assert_rows, pairwise_roc_auc, stages_run
from tests.conftest import configured
from tests.invented import SMALL_MODELS, intake_messages, moment, registrations

FEEDS = ("intake_events", "inspection_events")


def make_inspection_events(households):
    return [
        {**event, "inspected_at": event["submitted_at"]}
        for event in intake_messages(households)
    ]


@pytest.mark.parametrize(
    "feed, start, apply",
    [
        ("intake_events", updates.store_applications, updates.apply_intake),
        (
            "inspection_events",
            updates.store_inspection_status,
            updates.apply_inspections,
        ),
    ],
)
def test_merge_ignores_late_arriving_stale_event(
    spark, warehouse, folder_of, feed, start, apply
):
    start(
        read_table(spark, folder_of(registrations=[{"id": "a"}]), "registrations"),
        warehouse,
    )
    for event in reversed(make_inspection_events([{"id": "a"}] * 2)):
        merged_df = apply(
            read_table(spark, folder_of(**{feed: [event]}), feed), warehouse
        )
    assert_rows(merged_df.select("id", "event_id"), [("a", 1)])


def test_retrained_candidate_is_promoted_after_concept_drift(
    spark, warehouse, folder_of
):
    historical = registrations(300)
    drifted = [
        {**household, LABEL: int(household["own_rent"] == "Renter")}
        for household in [*historical[:20], *registrations(1181, seed=2)]
    ]
    feeds = {
        "intake_events": intake_messages(drifted),
        "inspection_events": make_inspection_events(drifted),
    }
    input_dir = folder_of(registrations=[*historical, drifted[-1]], **feeds)
    tables = read_tables(spark, input_dir, "registrations", *FEEDS)
    candidate, current = sorted(
        promote_better_scorer(
            **tables, warehouse=warehouse, settings=SMALL_MODELS
        ).collect()
    )

    test_labels = {
        household["id"]: household[LABEL]
        for household in drifted[-math.ceil(len(drifted) / 5) :]
    }
    assert current[1:4] == (
        sum(household["inspected"] for household in historical),
        len(test_labels),
        sum(test_labels.values()),
    )
    assert candidate.train_rows == sum(
        household["inspected"] for household in historical[20:]
    ) + len(drifted) - len(test_labels)
    assert (
        candidate.is_serving
        and not current.is_serving
        and candidate.f1 > 0.9 > current.f1
    )
    test_df = tables["intake_events"].filter(
        tables["intake_events"].id.isin(*test_labels)
    )
    for scorer_path, metrics in (
        (SERVING_SCORER_PATH, candidate),
        (comparison_scorer_path("current"), current),
    ):
        scored = ApplicationScorer.load(warehouse, scorer_path).score(test_df).collect()
        expected_auc = pairwise_roc_auc(
            [test_labels[row.id] for row in scored],
            [row.repair_probability for row in scored],
        )
        assert metrics.roc_area == pytest.approx(expected_auc)


def test_current_model_is_retained_without_new_inspections(spark, folder_of):
    input_dir = folder_of(
        registrations=registrations(100), intake_events=[], inspection_events=[]
    )
    comparison_df = retrain_and_promote(spark, input_dir, SMALL_MODELS).drop(
        "train_rows"
    )
    assert_rows(
        comparison_df,
        [
            ("current", 0, 0, None, None, None, True),
            ("candidate", 0, 0, None, None, None, False),
        ],
    )


def test_worklist_rescores_corrections_and_drops_inspected_households(spark, folder_of):
    households = registrations(120, seed=4)
    correction = {**households[5], "id": households[0]["id"]}
    applications = intake_messages(
        [*households, correction, {"id": "blank"}, {"id": None}]
    )
    late_stale_event = {**applications[0], "event_id": 999, "received_at": moment(9)}
    inspections = make_inspection_events([households[-1], {"id": "stranger"}])
    inspections.append(
        {"event_id": 7, "id": households[1]["id"], "received_at": moment(9)}
    )
    input_dir = folder_of(
        registrations=registrations(1500),
        intake_events=[*applications * 2, late_stale_event],
        inspection_events=inspections,
    )
    worklist = {
        row.id: row
        for row in stream_inspection_worklist(spark, input_dir, SMALL_MODELS).collect()
    }

    assert worklist.keys() == {household["id"] for household in households[2:-1]} | {
        households[0]["id"],
        "blank",
    }
    assert worklist[households[0]["id"]][1:5] == (
        len(households),
        *worklist[households[5]["id"]][2:5],
    )
    for disaster in (1, 2, None):
        queue = [row for row in worklist.values() if row.disaster_number == disaster]
        queue.sort(key=lambda row: (-row.repair_probability, row.id))
        assert [row.priority for row in queue] == list(range(1, len(queue) + 1))
    mean_owner_score, mean_renter_score = (
        statistics.mean(
            worklist[household["id"]].repair_probability
            for household in households[2:-1]
            if household["own_rent"] == tenure
        )
        for tenure in ("Owner", "Renter")
    )
    assert mean_owner_score > mean_renter_score


def test_training_features_exclude_events_received_after_inspection(
    spark, warehouse, folder_of
):
    area = {"disaster_number": 1, "damaged_zip_code": "00901"}
    applications = [
        {
            "event_id": i,
            "id": household_id,
            "submitted_at": moment(i / 100),
            "received_at": moment(day),
            **area,
        }
        for i, (household_id, day) in enumerate(
            [("a", 1), ("a", 2), ("b", 1), ("c", 1), ("late", 9)]
        )
    ]
    inspections = [
        {
            "event_id": i,
            "id": household_id,
            "inspected_at": moment(inspected_day),
            "received_at": moment(received_day),
            LABEL: label,
        }
        for i, (household_id, inspected_day, received_day, label) in enumerate(
            [
                ("a", 2, 3, 1),
                ("b", 3, 4, 0),
                ("c", 6, 5, 1),
                ("late", 2, 2, 1),
                ("a", 1.5, 8, 0),
            ]
        )
    ]
    feeds = read_tables(
        spark,
        folder_of(intake_events=applications, inspection_events=inspections),
        *FEEDS,
    )
    training_df = write_training_set(**feeds, warehouse=warehouse)
    assert_rows(
        training_df.select(
            "id", "intake_event_id", "target", "area_visits", "area_repair_rate"
        ),
        [("a", 0, 1, 0, None), ("b", 2, 0, 0, None), ("c", 3, 1, 2, 0.5)],
    )
    assert_rows(warehouse.read("reports/training_set_coverage"), [(4, 1)])


def test_batch_too_large_to_broadcast_does_not_shuffle_unaffected_rows(
    spark, warehouse, folder_of
):
    ids = [*(f"home-{i}" for i in range(10_000)), "home-0", None]
    moved_ids = {*ids[:40], "new"}
    inspected_ids = {*ids[20:60], "new", "stranger"}
    input_dir = folder_of(
        registrations=[
            {"id": household_id, "damaged_city": "Old", "inspected": 0}
            for household_id in ids
        ],
        intake_events=intake_messages(
            [{"id": household_id, "damaged_city": "New"} for household_id in moved_ids]
        ),
        inspection_events=make_inspection_events(
            [{"id": household_id} for household_id in inspected_ids]
        ),
    )
    warehouse.replace(RAW_TABLE, read_table(spark, input_dir, "registrations"))
    low_broadcast_conf = {
        BROADCAST_BYTES: "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, low_broadcast_conf), stages_run(spark) as stages:
        apply_event_batch(*read_tables(spark, input_dir, *FEEDS).values(), warehouse)

    assert max(stage.shuffleWriteRecords() for stage in stages) < len(ids) / 10
    expected = [
        (
            household_id,
            "New" if household_id in moved_ids else "Old",
            int(household_id in inspected_ids),
        )
        for household_id in [*ids, "new"]
    ]
    assert_rows(
        warehouse.read(RAW_TABLE).select("id", "damaged_city", "inspected"), expected
    )


@pytest.mark.parametrize("room", ["2000", "2000000"])
def test_batch_scans_raw_table_once_to_merge_and_twice_to_clean(
    spark, warehouse, folder_of, room
):
    households = [
        {**household, "inspected": int(i % 100 == 0)}
        for i, household in enumerate(registrations(5000))
    ]
    feeds = {
        "intake_events": intake_messages([*households[:40], {"id": "new"}]),
        "inspection_events": make_inspection_events(households[:60]),
    }
    input_dir = folder_of(registrations=households, **feeds)
    warehouse.replace(RAW_TABLE, read_table(spark, input_dir, "registrations"))
    with configured(spark, {BROADCAST_BYTES: room}), stages_run(spark) as stages:
        apply_event_batch(*read_tables(spark, input_dir, *FEEDS).values(), warehouse)

    assert sum(stage.inputRecords() for stage in stages) < 3.5 * len(households)
    assert len((warehouse.root / RAW_TABLE).names()) == 1


def test_batches_preserve_null_and_duplicate_ids_and_defer_early_inspections(
    spark, warehouse, folder_of, any_size
):
    existing_rows = [
        {"id": household_id, "damaged_city": "Old", "inspected": 0}
        for household_id in [*["a"] * 50, "b", "", None, None]
    ]
    warehouse.replace(
        RAW_TABLE,
        read_table(spark, folder_of(registrations=existing_rows), "registrations"),
    )
    city_updates = [("a", "Stale"), ("a", None), (None, "Nowhere"), ("new", "New")]
    stale, null_city, null_id, new = intake_messages(
        [
            {"id": household_id, "damaged_city": city}
            for household_id, city in city_updates
        ]
    )
    early_inspections = make_inspection_events(
        [{"id": "new"}, {"id": "stranger"}, {"id": None}]
    )
    batches = [
        ([null_city, null_city, null_id], early_inspections),
        ([], []),
        ([stale, new], make_inspection_events([{"id": "b"}])),
    ]
    for batch in batches:
        apply_event_batch(
            *read_tables(spark, folder_of(**dict(zip(FEEDS, batch))), *FEEDS).values(),
            warehouse,
        )

    expected = [
        *[("a", None, 0)] * 50,
        ("b", "Old", 1),
        ("", "Old", 0),
        *[(None, "Old", 0)] * 2,
        ("new", "New", 1),
    ]
    assert_rows(
        warehouse.read(RAW_TABLE).select("id", "damaged_city", "inspected"), expected
    )


def test_batch_widens_column_types_of_unaffected_rows(spark, warehouse, folder_of):
    households = [{"id": "a", "rpfvl": 1.0}, {"id": "b", "rpfvl": 2.0}]
    input_dir = folder_of(
        registrations=households,
        intake_events=[],
        inspection_events=make_inspection_events([{"id": "a", "rpfvl": 0.5}]),
    )
    raw_df = read_table(spark, input_dir, "registrations")
    warehouse.replace(
        RAW_TABLE, raw_df.withColumn("rpfvl", raw_df["rpfvl"].cast("long"))
    )
    apply_event_batch(*read_tables(spark, input_dir, *FEEDS).values(), warehouse)
    assert_rows(
        warehouse.read(RAW_TABLE).select("id", "rpfvl"), [("a", 0.5), ("b", 2.0)]
    )


def test_interrupted_batch_can_be_retried(spark, warehouse, folder_of, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    input_dir = folder_of(
        registrations=[{"id": "a"}],
        intake_events=intake_messages([{"id": "b"}]),
        inspection_events=[],
    )
    warehouse.replace(RAW_TABLE, read_table(spark, input_dir, "registrations"))
    feeds = read_tables(spark, input_dir, *FEEDS).values()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merge, "update_matching", raise_interrupted)
        apply_event_batch(*feeds, warehouse)
    assert_rows(warehouse.read(RAW_TABLE).select("id"), [("a",)])

    apply_event_batch(*feeds, warehouse)
    assert_rows(warehouse.read(RAW_TABLE).select("id"), [("a",), ("b",)])


@pytest.mark.parametrize("room", ["2000", "2000000"])
def test_upsert_scans_target_table_once_and_feed_twice(
    spark, warehouse, folder_of, room
):
    households = [{"id": f"home-{i}"} for i in range(5000)]
    events = intake_messages([*households[:49], {"id": "new"}] * 100)
    input_dir = folder_of(registrations=households, intake_events=events)
    updates.store_applications(read_table(spark, input_dir, "registrations"), warehouse)
    with configured(spark, {BROADCAST_BYTES: room}), stages_run(spark) as stages:
        updates.apply_intake(read_table(spark, input_dir, "intake_events"), warehouse)
    assert sum(stage.inputRecords() for stage in stages) < 1.5 * len(
        households
    ) + 2 * len(events)


def test_upsert_preserves_null_and_unmatched_duplicate_ids(
    spark, warehouse, folder_of, any_size
):
    existing_rows = [
        {"id": household_id, "damaged_city": "Old"}
        for household_id in [*["a"] * 50, "A", "A", "", None, None]
    ]
    updates.store_applications(
        read_table(spark, folder_of(registrations=existing_rows), "registrations"),
        warehouse,
    )
    events = intake_messages(
        [{"id": "a"}, {"id": "new", "damaged_city": "New"}, {"id": ""}, {"id": None}]
    )
    expected = [
        ("a", None, 0, "updated"),
        ("new", "New", 1, "inserted"),
        ("", None, 2, "updated"),
    ]
    expected += [("A", "Old", None, "kept"), (None, "Old", None, "kept")] * 2
    for batch in (events * 2, [], events):
        merged_df = updates.apply_intake(
            read_table(spark, folder_of(intake_events=batch), "intake_events"),
            warehouse,
        )
        assert_rows(
            merged_df.select("id", "damaged_city", "event_id", "origin"), expected
        )
