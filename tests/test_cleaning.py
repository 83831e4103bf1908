"""Test cleaning, profiling and validation on inputs small enough to verify manually."""

import logging
from collections import Counter
from functools import partial

import pytest

from stormledger.operators.clean import split_columns
from stormledger.operators.joins import join_on_key
from stormledger.operators.raking import rake
from stormledger.plans.cleaning import rules
from stormledger.plans.cleaning.upkeep import cleaning_funnel
from stormledger.plans.features.matrix import build_matrix, join_household_tables
from stormledger.plans.ingest.load import report_distributions
from stormledger.plans.quality.bias import RAKING_PASSES, inspection_bias_raking
from stormledger.plans.quality.checks import check_entity_tables
from stormledger.plans.quality.profiling import preview_rows
from stormledger.plans.reports import incomes, repairs
from stormledger.plans.tables import (
    ENTITY_COLUMNS,
    LABEL,
    RAW_COLUMNS,
    RESIDENCE_TYPES,
    STATE,
    read_table,
)
from tests.compare import assert_rows, to_sorted_rows
from tests.conftest import LARGE_SCALE_CONF, configured
from tests.invented import registrations, write_tables

COLUMNS = (
    "id",
    STATE,
    "inspected",
    LABEL,
    "primary_residence",
    "gross_income",
    "own_rent",
    "residence_type",
)
RAW = [
    ("a", "XX", 1, 1, 1, 10_000, "Owner", "House/Duplex"),
    ("b", "XX", 0, 1, 1, 30_001, "Renter", "Apartment"),
    ("c", "XX", 1, 0, 1, None, "Renter", "Condo"),
    ("d", "XX", 1, 1, 0, 0, "Unknown", None),
    ("e", "YY", 1, 0, 1, None, "Owner", "Townhouse"),
    ("f", "ZZ", 1, None, 1, 50_000, "Owner", "Condo"),
    ("g", None, 1, 1, 1, 70_000, "Owner", "Condo"),
    (None, "ZZ", 1, 1, 1, -5, "Owner", "Condo"),
    ("i", "ZZ", 1, 1, None, 60_000, "Renter", "Condo"),
    ("j", "ZZ", 1, 1, 1, 200_000, "Owner", "Mobile Home"),
]


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("raw"),
        {"registrations": [dict(zip(COLUMNS, row)) for row in RAW]},
    )


@pytest.fixture(scope="module")
def raw(spark, raw_dir):
    return read_table(spark, raw_dir, "registrations")


@pytest.fixture(scope="module")
def base(raw):
    return rules.clean(raw, rules.compute_state_income_medians(raw))


@pytest.fixture(scope="module")
def entities(base):
    return split_columns(base, "id", ENTITY_COLUMNS)


def test_state_medians_include_rows_dropped_by_cleaning(raw):
    assert_rows(
        rules.compute_state_income_medians(raw),
        [("XX", 20_000.5, 2), ("ZZ", 60_000.0, 3), (None, 70_000.0, 1)],
    )


def test_imputes_only_missing_values(base):
    assert_rows(
        base.select("id", "gross_income", "gross_income_imputed"),
        [
            ("a", 10_000.0, 0),
            ("c", 20_000.5, 1),
            ("d", 0.0, 0),
            ("e", 0.0, 1),
            ("j", 200_000.0, 0),
        ],
    )
    assert_rows(
        base.select("water_level", "repair_amount", "flood_damage").distinct(),
        [(0, 0.0, None)],
    )


def test_cleaning_funnel_accounts_for_every_raw_row(spark, raw_dir):
    outcomes_df = cleaning_funnel(spark, raw_dir).groupBy("outcome").sum("n")
    assert_rows(
        outcomes_df,
        [("kept", 5), *((reason, 1) for reason in rules.required_row_conditions())],
    )


def test_joining_entity_tables_reconstructs_base_table(base, entities):
    assert_rows(
        join_on_key(list(entities.values()), "id").select(base.columns),
        to_sorted_rows(base),
    )


def test_reports(entities):
    registrants_df = entities["registrants"]
    damage_df = entities["damage_assessment"]
    assert_rows(
        repairs.build_state_report(
            repairs.state_totals(damage_df, entities["locations"], 1), 1
        ),
        [
            ("ZZ", 1, 1, 100.0, True, 1),
            ("XX", 3, 2, 66.7, True, 2),
            ("YY", 1, 0, 0.0, False, 3),
        ],
    )
    assert_rows(
        repairs.state_totals(damage_df, entities["locations"], 3), [("XX", 3, 2)]
    )
    assert_rows(
        repairs.build_tenure_report(repairs.tenure_totals(registrants_df, damage_df)),
        [("Owner", 3, 2, 66.7, 70_000.0), ("Renter", 1, 0, 0.0, 20_001.0)],
    )
    assert_rows(incomes.reported_incomes(registrants_df), [("a", 10_000.0)])


def test_feature_matrix_encodes_tenure_and_residence_type(entities):
    matrix_df = build_matrix(
        join_household_tables(
            entities["registrants"],
            entities["damage_assessment"],
            entities["locations"],
        )
    )
    assert_rows(
        matrix_df.select("id", "is_owner", *RESIDENCE_TYPES),
        [
            ("a", 1, 1, 0, 0, 0),
            ("c", 0, 0, 0, 0, 0),
            ("e", 1, 0, 0, 0, 1),
            ("j", 1, 0, 0, 1, 0),
        ],
    )


def test_quality_checks_detect_injected_errors(entities):
    locations_df = entities["locations"]
    duplicate_df = locations_df.filter("id = 'a'")
    failed_df = check_entity_tables(
        {**entities, "locations": locations_df.union(duplicate_df).union(duplicate_df)}
    ).filter("NOT passed")
    assert_rows(
        failed_df.select("check_name", "table_name", "observed"),
        [
            *(
                ("row_count", name, 7 if name == "locations" else 5)
                for name in entities
            ),
            ("unique_key", "locations", 1),
            ("not_null", "assistance_outcomes", 5),
        ],
    )


def test_preview_transposes_rows_with_lowest_ids(spark, raw_dir):
    first_rows = [
        {column: str(value) for column, value in zip(COLUMNS, row) if value is not None}
        for row in RAW[:3]
    ]
    expected = [
        (column, i, *(row.get(column) for row in first_rows))
        for i, column in enumerate(RAW_COLUMNS, 1)
    ]
    assert_rows(preview_rows(spark, raw_dir), expected)


def test_failed_distribution_is_skipped_with_warning(raw, warehouse, caplog):
    with caplog.at_level(logging.WARNING):
        report_distributions(raw, ["no_such_column", "inspected"], warehouse)
    assert "left out the distribution of no_such_column" in caplog.text
    assert_rows(
        warehouse.read("reports/raw_distributions"),
        [("inspected", "1", 9, 90.0, 1), ("inspected", "0", 1, 10.0, 2)],
    )


def test_raking_matches_row_level_reweighting(spark, folder_of):
    rows = [
        *registrations(300),
        {"inspected": 1, LABEL: 1},
        {"inspected": 0},
        {STATE: "never visited", LABEL: 1},
    ]
    cell_keys = [
        (
            row.get(STATE),
            int(row.get("own_rent") == "Owner"),
            int(row.get("home_owners_insurance") == 1),
        )
        for row in rows
    ]
    weights = {i: 1.0 for i, row in enumerate(rows) if row.get("inspected") == 1}
    for dim in [0, 1, 2] * RAKING_PASSES:
        target_totals = Counter(key[dim] for key in cell_keys)
        weighted_totals = Counter()
        for i, weight in weights.items():
            weighted_totals[cell_keys[i][dim]] += weight
        for i in weights:
            weights[i] *= (
                target_totals[cell_keys[i][dim]] / weighted_totals[cell_keys[i][dim]]
            )

    indices_by_cell = {
        cell: [i for i in weights if cell_keys[i] == cell] for cell in set(cell_keys)
    }
    expected = [
        (
            *cell,
            len(indices),
            weights[indices[0]],
            sum(weights[i] * rows[i][LABEL] for i in indices),
        )
        for cell, indices in indices_by_cell.items()
        if indices
    ]
    assert_rows(inspection_bias_raking(spark, folder_of(registrations=rows)), expected)


def test_distributed_raking_matches_in_memory_raking(spark, table):
    cells = [
        ("a", 0, 9, 2),
        ("a", 1, 4, 1),
        (None, 0, 3, 3),
        (None, 1, 8, 1),
        ("b", 1, 5, 0),
    ]
    run_raking = partial(
        rake,
        table("x string, y long, n long, seen long", *cells),
        ["x", "y"],
        "n",
        "seen",
        passes=2,
    )
    in_memory_rows = to_sorted_rows(run_raking())
    with configured(spark, LARGE_SCALE_CONF):
        assert_rows(run_raking(), in_memory_rows)
