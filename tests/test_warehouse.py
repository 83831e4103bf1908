import subprocess
import sys
from pathlib import Path
from textwrap import dedent
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from stormledger.operators.joins import join_on_key
from stormledger.plans.ingest.publishing import PUBLISHED_TABLES, publish_exports
from stormledger.session import (
    CHECKPOINT_DIR,
    build_session,
    run_concurrently,
    shared_folder,
)
from stormledger.sources.files import Folder
from stormledger.sources.parquet import BucketSpec, write_split_by_flag
from stormledger.sources.releases import RETIRED, Release
from stormledger.sources.warehouse import Warehouse
from tests.compare import assert_rows, physical_plan, stages_run
from tests.conftest import configured


def versions(warehouse, name):
    return sorted(str(path) for path in Path(warehouse.root.path, name).iterdir())


def test_table_can_be_rebuilt_from_itself(warehouse, table):
    warehouse.replace("homes", table("id long, town string", (1, "a"), (2, "b")))
    warehouse.replace("homes", warehouse.read("homes").filter("id = 2").drop("town"))
    assert_rows(warehouse.read("homes"), [(2,)])
    assert versions(warehouse, "homes") == [warehouse.path("homes")]


def test_export_overwrites_same_path_and_preserves_unrelated_files(
    spark, warehouse, table
):
    export = warehouse.export_csv("homes", table("id long", (1,), (2,)).coalesce(1))
    assert (
        export.path == f"{warehouse.root.path}/data/homes.csv"
        and export.size_mib * 2**20 == len("id\n1\n2\n")
    )
    notes = [
        Path(warehouse.root.path, name)
        for name in ("data/homes.csv/_notes", "data/notes", "staging/notes")
    ]
    for note in notes:
        note.write_text("kept")

    Release(warehouse.root).stage("homes", table("id long", (3,)))
    assert_rows(spark.read.csv(export.path, header=True), [("1",), ("2",)])
    assert (
        Warehouse(spark, warehouse.root.path)
        .export_csv("homes", table("id long", (4,)))
        .path
        == export.path
    )
    assert_rows(spark.read.csv(export.path, header=True), [("4",)])
    assert (
        versions(warehouse, "staging") == [str(notes[2])]
        and len(versions(warehouse, RETIRED)) == 2
    )
    assert all(note.read_text() == "kept" for note in notes)


def test_export_does_not_overwrite_unmanaged_file(warehouse, table):
    unmanaged_file = Path(warehouse.exported("homes"))
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("kept")
    with pytest.raises(FileExistsError):
        warehouse.export_csv("homes", table("id long", (1,)))
    assert unmanaged_file.read_text() == "kept"


def test_interrupted_release_keeps_previous_release_active(spark, folder_of):
    locations = [{"id": "a", "damaged_city": 'é,"\n'}] * 3 + [
        {"id": "", "census_year": 2020}
    ]
    audit_df = publish_exports(
        spark,
        folder_of(**dict.fromkeys(PUBLISHED_TABLES, []) | {"locations": locations}),
    )
    stats_by_run = {"first": (4, 21, 15), "stopped": (4, 21, 15), "second": (2, 11, 5)}
    assert_rows(
        audit_df,
        [
            (
                run,
                name,
                f"data/{name}.csv",
                *(stats if name == "locations" else (0, 0, 0)),
            )
            for run, stats in stats_by_run.items()
            for name in PUBLISHED_TABLES
        ],
    )


def test_failed_write_keeps_previous_version_active(warehouse, table):
    def fail_mid_write(path):
        table("id long", (2,)).write.parquet(path)
        raise OSError("made-up failure")

    warehouse.replace("homes", table("id long", (1,)))
    with pytest.raises(OSError):
        warehouse.publish("homes", fail_mid_write)
    assert_rows(warehouse.read("homes"), [(1,)])
    assert_rows(warehouse.replace("homes", table("id long", (3,))), [(3,)])


def test_run_does_not_delete_output_of_other_runs(spark, warehouse, table):
    warehouse.replace("homes", table("id long", (1,)))
    first_version_path = warehouse.path("homes")
    later_run = Warehouse(spark, warehouse.root.path)
    later_run.build("homes", lambda: table("id long", (2,)))
    assert_rows(warehouse.read("homes"), [(2,)])
    assert later_run.superseded("homes") == [first_version_path]
    assert_rows(spark.read.parquet(first_version_path), [(1,)])
    with pytest.raises(FileExistsError):
        Folder(spark, first_version_path).claim()


def test_resumed_run_reuses_completed_tables(spark, warehouse, table):
    warehouse.build("homes", lambda: table("id long", (1,)))
    resumed_run = Warehouse(spark, warehouse.root.path, warehouse.run_id)
    assert_rows(
        resumed_run.build("homes", lambda: pytest.fail("the table was built again")),
        [(1,)],
    )


def test_read_error_names_missing_table(warehouse):
    with pytest.raises(FileNotFoundError, match="holds no homes"):
        warehouse.read("homes")


def test_run_id_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "../elsewhere")


def test_bucketed_tables_join_without_shuffle_in_later_run(
    spark, warehouse, table, as_if_huge
):
    for name in ("a", "b"):
        warehouse.replace(
            name,
            table(f"id string, {name} long", *((str(n), n) for n in range(50))),
            BucketSpec("id", 4),
        )
    later_run = Warehouse(spark, warehouse.root.path)
    joined_df = join_on_key([later_run.read("a"), later_run.read("b")], "id")
    assert "Exchange" not in physical_plan(joined_df)
    assert_rows(joined_df, [(str(n), n, n) for n in range(50)])
    assert not spark.catalog.listTables()


def test_scratch_warehouse_uses_configured_checkpoint_dir(spark):
    assert Warehouse.scratch(spark).root.path.startswith(spark.conf.get(CHECKPOINT_DIR))


def test_existing_config_overrides_session_defaults(spark):
    tz_key = "spark.sql.session.timeZone"
    assert spark.conf.get(tz_key) == "UTC" and "RocksDB" in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    with configured(spark, {tz_key: "America/Chicago"}):
        assert build_session().conf.get(tz_key) == "America/Chicago"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(cluster_session)


def test_only_temporary_shared_folder_is_deleted_on_exit(tmp_path):
    script = """
        import pathlib, sys, unittest.mock
        from stormledger.session import shared_folder

        for setting in (None, sys.argv[1]):
            context = unittest.mock.Mock(master="local", getCheckpointDir=lambda: None)
            folder = shared_folder(unittest.mock.Mock(sparkContext=context, **{"conf.get.return_value": setting}))
            pathlib.Path(folder, "checkpoint").touch()
            print(folder)
    """
    repo_root = Path(__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", dedent(script), tmp_path], cwd=repo_root
    )
    assert [Path(folder).exists() for folder in stdout.decode().splitlines()] == [
        False,
        True,
    ]
    assert (tmp_path / "checkpoint").exists()


def test_failing_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_split_write_does_not_sort_or_modify_session_config(
    spark, warehouse, monkeypatch
):
    captured_confs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: captured_confs.append(spark.conf.getAll) or original_write(*args),
    )
    with stages_run(spark) as stages:
        odd, even = write_split_by_flag(
            spark.range(0, 4, 1, 1).selectExpr("id", "id % 2 = 1 AS odd"),
            "odd",
            warehouse.root,
        )

    assert captured_confs == [spark.conf.getAll]
    assert [stage.peakExecutionMemory() for stage in stages] == [0]
    assert_rows(spark.read.parquet(odd.path), [(1,), (3,)])
    assert_rows(spark.read.parquet(even.path), [(0,), (2,)])
