import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from stormledger.plans.tables import LABEL, STATE
from stormledger.plans.training.stage import TrainingSettings
from stormledger.plans.triage.scoring import (
    score_new_registrations,
    triage_uninspected_households,
)
from stormledger.plans.triage.visits import inspection_schedule
from stormledger.streaming.intake import stream_score_intake
from tests.compare import pairwise_roc_auc
from tests.invented import SMALL_MODELS, intake_messages, registrations, write_tables

PENDING_REGISTRATION = {
    "id": "waiting twice",
    "inspected": 0,
    STATE: "AA",
    "own_rent": "Owner",
}
PAST = [
    *registrations(2000),
    PENDING_REGISTRATION,
    {**PENDING_REGISTRATION, "own_rent": "Renter"},
    {**PENDING_REGISTRATION, "id": "waiting once"},
    {**PENDING_REGISTRATION, "id": None},
    {**PENDING_REGISTRATION, STATE: None},
]
NEW_REGISTRATIONS = [
    record for record in registrations(900, seed=2) if record["inspected"]
]
MESSAGES = intake_messages(
    [
        {**NEW_REGISTRATIONS[0], "own_rent": "corrected later"},
        *NEW_REGISTRATIONS,
        {**NEW_REGISTRATIONS[0], "id": "twin"},
        {"id": "no income", STATE: "AA"},
        {"id": "new state", STATE: "QQ"},
        {"id": "blank"},
        {"id": None},
    ]
)


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory):
    tables = {"registrations": PAST, "intake_events": MESSAGES + MESSAGES[::9]}
    return write_tables(tmp_path_factory.mktemp("season"), tables)


@pytest.fixture(scope="module")
def scores(spark, season_dir):
    return score_new_registrations(spark, season_dir, SMALL_MODELS).collect()


def test_scores_achieve_near_optimal_auc(scores):
    by_id = {row.id: row for row in scores}
    labels = [record[LABEL] for record in NEW_REGISTRATIONS]
    optimal_auc = pairwise_roc_auc(
        labels,
        [
            (record["own_rent"] == "Owner") + (record[STATE] == "BB")
            for record in NEW_REGISTRATIONS
        ],
    )
    assert (
        pairwise_roc_auc(
            labels,
            [by_id[record["id"]].repair_probability for record in NEW_REGISTRATIONS],
        )
        > optimal_auc - 0.03
    )
    mean_owner_loss, mean_renter_loss = (
        statistics.mean(
            by_id[record["id"]].predicted_loss
            for record in NEW_REGISTRATIONS
            if record["own_rent"] == tenure
        )
        for tenure in ("Owner", "Renter")
    )
    assert mean_owner_loss > 1.5 * mean_renter_loss


def test_scores_latest_message_per_household_including_edge_cases(scores):
    assert sorted(row.event_id for row in scores) == [
        message["event_id"] for message in MESSAGES[1:-1]
    ]
    assert all(
        0 <= row.repair_probability <= 1 and 0 <= row.predicted_loss < math.inf
        for row in scores
    )
    by_id = {row.id: row for row in scores}
    assert by_id["twin"][2:] == by_id[NEW_REGISTRATIONS[0]["id"]][2:]
    median = statistics.median(
        filter(
            None,
            (record.get("gross_income") for record in PAST if record[STATE] == "AA"),
        )
    )
    assert [
        by_id[household_id][3:5] for household_id in ("no income", "new state", "blank")
    ] == [(median, 1), (0, 1), (0, 1)]


def test_stream_scores_each_message_once_and_matches_batch(spark, season_dir, scores):
    streamed = stream_score_intake(spark, season_dir, SMALL_MODELS).collect()
    assert sorted(row.event_id for row in streamed) == [
        message["event_id"] for message in MESSAGES
    ]
    by_event = {row.event_id: row.repair_probability for row in streamed}
    assert [by_event[row.event_id] for row in scores] == pytest.approx(
        [row.repair_probability for row in scores]
    )


def test_each_pending_household_is_ranked_once_in_its_state_queue(
    spark, season_dir, as_if_huge
):
    queues = defaultdict(list)
    full_forest_settings = TrainingSettings(boosting=SMALL_MODELS.boosting)
    for row in (
        triage_uninspected_households(spark, season_dir, full_forest_settings)
        .orderBy("priority")
        .collect()
    ):
        queues[row.state].append(row)
    pending = {
        (record[STATE], record["id"])
        for record in PAST
        if not record["inspected"] and record["id"] and record[STATE]
    }
    assert sorted(row[:2] for queue in queues.values() for row in queue) == sorted(
        pending
    )
    for queue in queues.values():
        assert [row.priority for row in queue] == list(range(1, len(queue) + 1))
        assert queue == sorted(
            queue,
            key=lambda row: (-row.repair_probability, -row.predicted_loss, row.id),
        )

    probs = {
        state: {row.id: row.repair_probability for row in queue}
        for state, queue in queues.items()
    }
    assert probs["AA"]["waiting twice"] == probs["AA"]["waiting once"]
    assert (
        statistics.mean(probs["BB"].values())
        > statistics.mean(probs["AA"].values()) + 0.1
    )
    for tenure in ("Owner", "Renter"):
        tenure_ids = {record["id"] for record in PAST if record["own_rent"] == tenure}
        aa, bb, cc = (
            statistics.mean(map(probs[state].get, tenure_ids & set(probs[state])))
            for state in ("AA", "BB", "CC")
        )
        assert bb > max(aa, cc)


def make_pending_cases():
    rng = random.Random(6)
    states = rng.choices(["AA", "BB", "CC", None], [70, 20, 8, 2], k=400)
    cases = [
        {
            "state": state,
            "zip_code": str(rng.randrange(9)),
            "repair_probability": round(rng.random(), 2),
        }
        for state in states
    ]
    cases += [
        {"state": "AA", "repair_probability": score} for score in (None, math.nan)
    ]
    return [{**case, "case_id": case_id} for case_id, case in enumerate(cases)]


def test_schedule_is_feasible_and_prioritizes_by_repair_probability(
    spark, folder_of, any_size
):
    cases = make_pending_cases()
    num_crews = 5
    visits_per_shift = 4
    folder = folder_of(scored_cases=[*cases, {"case_id": -1, "actual_repairs": 0}])
    schedule = inspection_schedule(spark, folder, num_crews, visits_per_shift).collect()

    assert sorted(row.case_id for row in schedule) == [
        case["case_id"] for case in cases
    ]
    assert len({row[:3] for row in schedule}) == len(schedule)
    assert all(
        1 <= row.crew <= num_crews and 1 <= row.stop <= visits_per_shift
        for row in schedule
    )
    shifts = {(row.day_no, row.crew, row.state) for row in schedule}
    assert len({shift[:2] for shift in shifts}) == len(shifts)
    last_day = max(row.day_no for row in schedule)
    assert all(
        Counter(day for day, _, _ in shifts)[day] == num_crews
        for day in range(1, last_day)
    )

    def get_score(row):
        return row.repair_probability if row.zip_code else 0

    states = {case["state"] for case in cases}
    assert {row.state for row in schedule if row.day_no == 1} == states
    for state in states:
        queue = sorted(
            (row for row in schedule if row.state == state),
            key=lambda row: (-get_score(row), row.case_id),
        )
        assert all(earlier.day_no <= later.day_no for earlier, later in pairwise(queue))
    daily_totals = [
        sum(get_score(row) for row in schedule if row.day_no == day)
        for day in range(2, last_day + 1)
    ]
    assert daily_totals == sorted(daily_totals, reverse=True)


def test_schedule_rejects_zero_crews(spark, folder_of):
    with pytest.raises(ValueError):
        inspection_schedule(spark, folder_of(scored_cases=[]), crews=0)
