"""Synthetic household data for tests. Labels follow known rules that the models are expected to learn."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stormledger.models.boosting import BoostingSettings
from stormledger.models.forest import ForestSettings
from stormledger.plans.tables import (
    FEATURE_COLUMNS,
    LABEL,
    RAW_COLUMNS,
    RESIDENCE_TYPES,
    SCHEMAS,
    STATE,
)
from stormledger.plans.training.stage import TrainingSettings

# The rules below are simple enough for a few trees to learn.
SMALL_MODELS = TrainingSettings(
    ForestSettings(trees=15, depth=5), BoostingSettings(trees=5, depth=3)
)


def moment(days: float) -> datetime:
    """Return the UTC timestamp `days` days after the start of the season."""
    return datetime(2025, 6, 1, tzinfo=timezone.utc) + timedelta(days=days)


def registrations(count: int, seed: int = 1) -> list[dict]:
    """Generate `count` synthetic registrations.

    Flooding, ownership and state BB increase the repair probability. Flooding and ownership also increase the loss.
    """
    rng = random.Random(seed)
    return [_make_registration(f"home-{seed}-{i:05d}", rng) for i in range(count)]


def feature_rows(count: int, seed: int = 1) -> list[dict]:
    """Generate feature rows for `count` households, including six edge cases, three of which fail `is_complete`."""
    inspected = [row for row in registrations(2 * count, seed) if row["inspected"]][
        :count
    ]
    rows = [
        {**_features(row), "row_id": 3 * i - 100} for i, row in enumerate(inspected)
    ]
    edge_cases = [
        {"target": None},
        {"gross_income": math.nan},
        {"rpfvl": None},
        {"state": None},
        {"state": ""},
    ]
    for row, overrides in zip(rows, edge_cases):
        row.update(overrides)
    rows[5] = {**rows[6], "row_id": rows[5]["row_id"]}
    return rows


def is_complete(row: Mapping[str, object]) -> bool:
    return all(
        value is not None and not math.isnan(value)
        for name, value in row.items()
        if name != "state"
    )


def intake_messages(rows: Sequence[dict]) -> list[dict]:
    """Build one intake message per registration, with timestamps an hour apart."""
    return [
        {
            **row,
            "event_id": i,
            "submitted_at": moment(i / 24),
            "received_at": moment(i / 24),
        }
        for i, row in enumerate(rows)
    ]


def csv_line(values: Sequence[object], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def export_lines(rows: Sequence[dict]) -> list[str]:
    """Serialize registrations as CSV lines, starting with the header."""
    return [
        csv_line(RAW_COLUMNS),
        *(csv_line([row.get(column) for column in RAW_COLUMNS]) for row in rows),
    ]


def archived_lines(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Build `registration_lines` rows from a mapping of file names to lines."""
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [
        dict(zip(SCHEMAS["registration_lines"].names, (i, *row)))
        for i, row in enumerate(rows)
    ]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write each table as `<name>.parquet` and return the directory path. Missing fields are written as null."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def _make_registration(household_id: str, rng: random.Random) -> dict:
    state = rng.choices(["AA", "BB", "CC", "DD"], [45, 30, 24.5, 0.5])[0]
    is_owner = rng.random() < 0.55
    is_flooded = rng.random() < 0.3
    application = {
        "id": household_id,
        "disaster_number": rng.choice([1, 2]),
        STATE: state,
        "household_composition": rng.randint(1, 5),
        "gross_income": None if rng.random() < 0.2 else rng.randrange(1, 900) * 100,
        "own_rent": "Owner" if is_owner else "Renter",
        "residence_type": rng.choice([*RESIDENCE_TYPES.values(), "Boat, moored"]),
        **{
            flag: rng.randint(0, 1)
            for flag in ("special_needs", "home_owners_insurance", "flood_insurance")
        },
        "primary_residence": 1,
        "inspected": int(rng.random() < 0.7),
    }
    if not application["inspected"]:
        return application
    log_odds = -3.5 + 4 * is_flooded + 2 * is_owner + 2 * (state == "BB")
    needs_repairs = rng.random() < 1 / (1 + math.exp(-log_odds))
    loss = round(math.exp(rng.gauss(6 + 2 * is_flooded + is_owner, 0.3)), 2)
    return application | {
        LABEL: int(needs_repairs),
        "flood_damage": int(is_flooded),
        **dict.fromkeys(("destroyed", "foundation_damage", "roof_damage"), 0),
        "rpfvl": loss if needs_repairs or rng.random() < 0.2 else None,
        "rental_assistance_eligible": int(needs_repairs != (rng.random() < 0.05)),
    }


def _features(row: dict) -> dict:
    return {column: row.get(column) or 0 for column in FEATURE_COLUMNS} | {
        "target": row[LABEL],
        "state": row[STATE],
        "is_owner": int(row["own_rent"] == "Owner"),
        "gross_income_imputed": int(row["gross_income"] is None),
        **{
            column: int(row["residence_type"] == category)
            for column, category in RESIDENCE_TYPES.items()
        },
    }


FEATURE_ROWS = feature_rows(3001)
COMPLETE_ROWS = [row for row in FEATURE_ROWS if is_complete(row)]
LOSS_ROWS = [row for row in COMPLETE_ROWS if row["rpfvl"] > 0]
