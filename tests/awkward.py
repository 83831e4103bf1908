"""Generate a dirty copy of the sample tables. All data quality issues are synthetic and injected for testing."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stormledger.plans.tables import (
    AID_AMOUNTS,
    DAMAGE_AMOUNTS,
    LABEL,
    RESIDENCE_TYPES,
    SCHEMAS,
    STATE,
)

_NON_NULL_COLUMNS = {
    "intake_events": {"event_id", "received_at"},
    "inspection_events": {"event_id", "received_at"},
    "registrants": {"gross_income_imputed"},
    "damage_assessment": {"inspected", *DAMAGE_AMOUNTS},
    "assistance_outcomes": set(AID_AMOUNTS),
    "ml_features": {"row_id", "gross_income_imputed", "is_owner", *RESIDENCE_TYPES},
    "scored_cases": {"case_id"},
}
_EDGE_CASE_STATES = ["", "qf", "QF ", "nan", "Ａ", "\U0001d400"]
_EDGE_CASE_VALUES = {
    STATE: _EDGE_CASE_STATES,
    "state": _EDGE_CASE_STATES,
    "id": ["", " "],
    "own_rent": ["", "owner"],
    "damaged_zip_code": ["", "12345\n", "١٢٣٤٥"],
    "damaged_city": ["", " ", '"', "A\r\nB", "\r", "\\", "#1,"],
    "census_block_id": [0, -5, 2**62 + 1],
    "inspected": [2],
    "flood_damage": [2, -1],
    LABEL: [2],
    "target": [2],
    "actual_repairs": [2],
    "predicted_repairs": [-1],
    "repair_probability": [0.0, 1.0, 1.5, -0.25, math.nan, math.inf],
    "predicted_loss_log": [math.nan, math.inf, -math.inf, -3.0],
    "actual_loss": [math.nan, math.inf, -10.0],
}


def write_dirty_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, injecting random nulls, edge-case values, duplicates, and a hot key in a third of the rows."""
    for table_name in SCHEMAS:
        original = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
        rng = random.Random(table_name)
        rows = original.to_pylist()
        dirty_rows = (
            _corrupt_lines(rows, rng)
            if table_name == "registration_lines"
            else _corrupt_rows(table_name, rows, rng)
        )
        rng.shuffle(dirty_rows)
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(dirty_rows[part::3], original.schema),
                table_dir / f"{part}.parquet",
            )


def _corrupt_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    if "event_id" in rows[0]:
        rows = list({row["event_id"]: row for row in rows}.values())
    hot_column = next(
        column for column in ("id", "zip_code", "state") if column in rows[0]
    )
    hot_value = rng.choice(rows)[hot_column]
    for row in rows:
        if rng.random() < 1 / 3:
            row[hot_column] = hot_value
        for column in row:
            if column in _EDGE_CASE_VALUES and rng.random() < 0.04:
                row[column] = rng.choice(_EDGE_CASE_VALUES[column])
            elif (
                column not in _NON_NULL_COLUMNS.get(table_name, ())
                and rng.random() < 0.015
            ):
                row[column] = None
    has_unique_rows = table_name in ("ml_features", "scored_cases")
    return rows if has_unique_rows else rows + rng.choices(rows, k=len(rows) // 8)


def _corrupt_lines(rows: list[dict], rng: random.Random) -> list[dict]:
    header = next(row["line"] for row in rows if row["line_no"] == 1)
    mutations = [
        lambda line: "",
        lambda line: "  ",
        lambda line: ",",
        lambda line: header,
        lambda line: line + ",",
        lambda line: "#" + line,
        lambda line: " " + line,
        lambda line: line.rpartition(",")[0],
        lambda line: '7,"CUT, ""OFF""',
        lambda line: '7," A ""B"", C\\",XT,00901,"",9223372036854775807',
        lambda line: "7,TOO RICH,XT,00901,1,9223372036854775808",
        lambda line: "7" + "," * 32 + "2025-02-30T00:00:00.000Z",
    ]
    unquoted_rows = [
        row for row in rows if row["line_no"] > 1 and '"' not in row["line"]
    ]
    for row, mutate in zip(
        rng.sample(unquoted_rows, 2 * len(mutations)), mutations * 2
    ):
        row["line"] = mutate(row["line"])
    return [
        *rows,
        {
            "line_id": 0,
            "file_name": "only a header+%20é.csv",
            "line_no": 1,
            "line": header,
        },
    ]
