"""Tests for reading and writing CSV. All malformed lines are synthetic."""

import csv
import gzip
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql.types import StructType

from stormledger.plans.ingest.load import csv_scan_infer, load_stage
from stormledger.sources import csv_lines
from stormledger.sources.csv_export import read_csv, write_csv
from stormledger.sources.csv_ingest import (
    parse_valid_records,
    read_tolerant,
    rejected_lines,
)
from tests.compare import assert_rows
from tests.conftest import configured
from tests.invented import archived_lines, csv_line, export_lines

SCHEMA = (
    StructType()
    .add("n", "long")
    .add("amount", "double")
    .add("zip", "string")
    .add("at", "timestamp")
)

ACCEPTED = {
    "1,2.5,00901,": (1, 2.5, "00901", None),
    "2,3": (2, 3.0, None, None),
    '"3","","",""': (3, None, None, None),
    '-4,-0.5," a, ""b"" \\",': (-4, -0.5, ' a, "b" \\', None),
    "9223372036854775807,,#,2024-02-29T12:00:00.000Z": (
        2**63 - 1,
        None,
        "#",
        datetime(2024, 2, 29, 12, tzinfo=timezone.utc),
    ),
    ",": (None, None, None, None),
}
REJECTED = {
    "": ("empty", None),
    '1,2,"cut, ""off""': ("unclosed_quote", None),
    '1,x,z,,"': ("unclosed_quote", None),
    "1,x,z,,": ("too_many_fields", None),
    "n,amount,zip,at": ("bad_value", "n"),
    "1.0,2": ("bad_value", "n"),
    " 1,2": ("bad_value", "n"),
    "9223372036854775808,1,z,": ("bad_value", "n"),
    "1,7f,z,never": ("bad_value", "amount"),
    "1,NaN": ("bad_value", "amount"),
    '1,"$1,200"': ("bad_value", "amount"),
    "1,2,z,2025-02-29T00:00:00.000Z": ("bad_value", "at"),
}


def make_fuzz_strings(count, alphabet):
    rng = random.Random(7)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


def test_each_line_is_accepted_or_rejected_with_first_error(table):
    lines_df = table("line string", *zip([*ACCEPTED, *REJECTED]))
    assert_rows(parse_valid_records(lines_df, SCHEMA), list(ACCEPTED.values()))
    assert_rows(
        rejected_lines(lines_df, SCHEMA),
        [(line, *error) for line, error in REJECTED.items()],
    )


def test_parses_python_csv_writer_output(table):
    texts = make_fuzz_strings(3000, "a\", \\#\t'é\u2028\x00")
    records = [
        (text, i, other) for i, (text, other) in enumerate(zip(texts, reversed(texts)))
    ]
    lines = [
        csv_line(record, quoting)
        for record in records
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    schema = StructType().add("a", "string").add("n", "long").add("b", "string")
    assert_rows(
        parse_valid_records(table("line string", *zip(lines)), schema), records * 2
    )


def test_treats_only_first_line_of_each_file_as_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'0,0,looks like data\r\n1,1,"cut\r\n2,2,b\r\n')
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"n,amount,zip,at\n3,3,c"))
    assert_rows(
        read_tolerant(spark, str(tmp_path), SCHEMA),
        [(2, 2.0, "b", None), (3, 3.0, "c", None)],
    )


def test_missing_path_fails_fast(spark, tmp_path):
    for read in (read_tolerant, read_csv):
        with pytest.raises(FileNotFoundError, match="nowhere"):
            read(spark, str(tmp_path / "nowhere"), SCHEMA)


def test_rejects_unsupported_column_types(table):
    with pytest.raises(ValueError, match="boolean"):
        parse_valid_records(table("line string"), StructType().add("yes", "boolean"))


def test_types_are_inferred_from_all_values(spark, folder_of):
    header = "n,amount,zip,at,mixed,blank"
    files = {
        "b.csv": [
            "other,header",
            "3,99999999999999999999,00901,,oops",
            header,
            '4,"cut',
            "1,2,3,4,5,6,7",
        ],
        "a.csv": [header, "1,2,77036,2025-09-30T00:00:00.000Z,5,", "", "-2"],
    }
    result_df = csv_scan_infer(
        spark, folder_of(registration_lines=archived_lines(files))
    )
    expected_types = ["bigint", "double", "string", "timestamp", "string", "string"]
    assert result_df.dtypes == list(zip(header.split(","), expected_types))
    assert_rows(
        result_df,
        [
            (1, 2.0, "77036", datetime(2025, 9, 30, tzinfo=timezone.utc), "5", None),
            (-2, None, None, None, None, None),
            (3, 1e20, "00901", None, "oops", None),
        ],
    )


def test_lines_are_numbered_across_splits_even_if_the_split_size_changes(
    spark, tmp_path, any_size
):
    files = {
        name: [f"{name}{line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
        for name in "ab"
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        numbered_df = csv_lines.read_numbered_lines(spark, str(tmp_path))
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert (
        sorted(
            (path[-1], line_no, line) for path, line_no, line in numbered_df.collect()
        )
        == expected
    )


def test_restores_large_file_in_parts_with_header_in_each(spark, table, tmp_path):
    name = f"odd/name=é{'g' * 200}.csv"
    lines = [
        (name, line_no, "head" if line_no == 1 else str(line_no))
        for line_no in range(1, 27)
    ]
    archive_df = table("file_name string, line_no long, line string", *lines)
    output_dir = csv_lines.restore_files(archive_df, str(tmp_path / "out"), 10)
    headers_df = csv_lines.scan_lines(spark.read, output_dir).filter("line = 'head'")
    assert_rows(
        csv_lines.with_archived_names(headers_df, archive_df).select("file_name"),
        [(name,)] * 3,
    )
    assert_rows(
        csv_lines.read_record_lines(spark, output_dir).select("line"),
        [(line,) for _, _, line in lines[1:]],
    )


def test_carriage_return_is_not_a_line_separator_in_load_or_quarantine(
    spark, table, tmp_path
):
    lines = list(
        enumerate(
            ["header", '1,1,"A\rB"', "2,2,C\r3", "4\r5,5", "6,6,z\r", "7\r", "", "\r"],
            1,
        )
    )
    archive_df = table(
        "line_no long, line string, file_name string",
        *((*line, "a.csv") for line in lines),
    )
    output_dir = csv_lines.restore_files(archive_df, str(tmp_path / "out"))
    assert_rows(
        csv_lines.read_numbered_lines(spark, output_dir).drop("file_name"), lines
    )
    assert_rows(
        read_tolerant(spark, output_dir, SCHEMA).select("n", "zip"),
        [(1, "A\rB"), (2, "C\r3"), (6, "z\r")],
    )
    assert_rows(
        rejected_lines(archive_df.filter("line_no > 1"), SCHEMA).select("line_no"),
        [(4,), (6,), (7,), (8,)],
    )


def test_skips_repeated_header_when_all_columns_are_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("zip,income\n00901,5\nzip,income\n00902,oops\n")
    assert_rows(
        read_tolerant(spark, str(tmp_path)), [("00901", "5"), ("00902", "oops")]
    )


@pytest.mark.parametrize("binding", ["position", "name"])
def test_reports_header_mismatch_and_supports_binding_by_name(
    warehouse, tmp_path_factory, caplog, binding
):
    input_dir = tmp_path_factory.mktemp("inbox")
    header = 'gross_income,"id",id,colour'
    (input_dir / "a.csv").write_text(
        "\n".join(
            [header, '5,"a,""1""",x,red', "6", "", header, "7,b,,,", '8,"cut', "$9,c"]
        )
    )
    (input_dir / "b.csv").write_text(
        "\n".join(export_lines([{"id": "d", "gross_income": 1}]))
    )
    raw_df = load_stage(str(input_dir), warehouse, binding)

    (mismatch,) = warehouse.read("reports/header_faults").collect()
    assert (len(mismatch.missing), *mismatch[2:]) == (
        40,
        ["colour"],
        ["id"],
        ["gross_income", "id"],
    )
    assert "a.csv doesn't fit" in caplog.text and "b.csv" not in caplog.text
    if binding == "name":
        assert_rows(
            raw_df.select("id", "gross_income"), [('a,"1"', 5), (None, 6), ("d", 1)]
        )
        assert_rows(warehouse.read("reports/raw_lines"), [(2, 3, 5)])


def test_schema_inference_keeps_new_columns_and_skips_rare_type_mismatches(
    warehouse, tmp_path_factory
):
    input_dir = tmp_path_factory.mktemp("inbox")
    (input_dir / "a.csv").write_text(
        "\n".join(["n,zip", *["1,00901"] * 10, "oops,1", "n,zip"])
    )
    (input_dir / "b.csv").write_text("amount,n,note\n2.5,2,1\n3,3,x\n")
    raw_df = load_stage(str(input_dir), warehouse, "infer")
    assert raw_df.dtypes == [
        ("n", "bigint"),
        ("zip", "string"),
        ("amount", "double"),
        ("note", "string"),
    ]
    assert_rows(
        raw_df,
        [(1, "00901", None, None)] * 10 + [(2, None, 2.5, "1"), (3, None, 3.0, "x")],
    )
    assert_rows(warehouse.read("reports/raw_lines"), [(2, 12, 2)])


def test_load_warns_when_no_records_are_valid(warehouse, tmp_path_factory, caplog):
    input_dir = tmp_path_factory.mktemp("inbox")
    (input_dir / "a.csv").write_text(
        "\n".join(f"{line},extra" for line in export_lines([{"id": "a"}]))
    )
    assert load_stage(str(input_dir), warehouse).isEmpty()
    assert "no line under" in caplog.text


def test_export_round_trips_through_spark_and_python_csv_readers(
    spark, table, tmp_path
):
    rows = [
        *zip(make_fuzz_strings(500, 'a", \\#\r\né\0'), range(2**62, 2**62 + 500)),
        ("x" * 50_000, 0),
        (None, None),
    ]
    source_df = table("text string, n long", *rows).repartition(3)
    write_csv(source_df, str(tmp_path / "out"))
    assert_rows(read_csv(spark, str(tmp_path / "out"), source_df.schema), rows)

    records = []
    for path in (tmp_path / "out").glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [
                (record["text"], record["n"]) for record in csv.DictReader(file)
            ]
    assert sorted(records) == sorted(
        tuple("" if value is None else str(value) for value in row) for row in rows
    )
