"""Test the table store's load modes and its state after an interrupted load."""

from __future__ import annotations

import subprocess
import sys
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plumbline import runtime
from plumbline.sources.store import BUCKETS_SETTING, ConflictError, Load, TableStore
from tests.results import assert_rows_equal


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "project string, value int"
    )


def test_project_codes_round_trip(store, rows):
    values = [
        (code, 1) for code in ("007", "7", "", None, "a/b=c%", "A", "a", "x" * 500)
    ]
    store.replace({"t": rows(*values)})
    assert_rows_equal(store.read("t"), values)
    assert_rows_equal(store.read("t", ["", "007"]), [("", 1), ("007", 1)])
    assert_rows_equal(store.read("t", rows(("a", 5), ("a", 6))), [("a", 1)])
    assert_rows_equal(store.read("t", []), [])


def test_replace_by_key_preserves_other_rows_and_existing_files(store, rows, tmp_path):
    store.replace({"t": rows(("a", 1), ("b", 1), ("c", 1))})
    original_df = store.read("t")
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    store.commit(
        {
            "t": Load.replacing(
                rows(("a", 0), ("b", 0)).select("project"), rows(("a", 2))
            )
        }
    )
    store.commit({"t": Load.appended(rows(("a", 3)))})

    assert_rows_equal(store.read("t"), [("a", 2), ("a", 3), ("c", 1)])
    assert_rows_equal(store.read("t", ["b"]), [])
    assert original_df.count() == 3
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    store.compact("t")
    assert_rows_equal(store.read("t"), [("a", 2), ("a", 3), ("c", 1)])


def test_failed_commit_leaves_all_tables_unchanged(store, rows):
    store.replace({"one": rows(("a", 1)), "two": rows(("a", 1))}, {"step": 1})
    failing_df = rows(("a", 2)).withColumn(
        "value", F.raise_error(F.lit("lost")).cast("int")
    )
    with pytest.raises(PySparkException):
        store.replace({"one": rows(("a", 2)), "two": failing_df}, {"step": 2})
    assert_rows_equal(store.read("one").union(store.read("two")), [("a", 1), ("a", 1)])
    assert store.mark("step") == 1


def test_commit_does_not_overwrite_concurrently_modified_table(
    spark, store, rows, monkeypatch
):
    concurrent_store = TableStore(spark, store.root)
    monkeypatch.setattr(
        store, "_write", lambda *_: concurrent_store.replace({"t": rows(("b", 2))})
    )
    with pytest.raises(RuntimeError, match="another job changed t"):
        store.replace({"t": rows(("a", 1))})
    assert_rows_equal(concurrent_store.read("t"), [("b", 2)])


def test_commit_from_stale_snapshot_raises_conflict(store, rows):
    store.replace({"t": rows(("a", 1))})
    snapshot = store.pinned()
    store.replace({"t": rows(("a", 2))})
    with pytest.raises(ConflictError):
        snapshot.commit({"t": Load.appended(snapshot.read("t"))})
    assert_rows_equal(store.read("t"), [("a", 2)])


def test_compaction_preserves_rejected_rows_and_lists_unused_loads(
    store, rows, tmp_path
):
    store.replace(
        {
            "t": rows(("a", 1), ("a", -1)).withColumn(
                "refusal", F.when(F.col("value") < 0, "low")
            )
        }
    )
    [first_load] = tmp_path.glob("t/*")
    assert store.unused_loads() == []
    store.compact("t")
    assert_rows_equal(store.read("t"), [("a", 1)])
    assert_rows_equal(store.refused("t"), [("a", -1, "low")])
    assert store.unused_loads() == [str(first_load)] and first_load.exists()


def test_read_scans_few_files_after_many_small_commits(spark, store, configure):
    expected = {}
    for step in range(50):
        configure(BUCKETS_SETTING, 1 + step // 20)
        project = str(step * step % 11)
        is_delete = step % 3 == 0
        key_df = spark.sql("SELECT :project AS project", {"project": project})
        store.commit(
            {
                "t": Load.replacing(
                    key_df, key_df.withColumn("value", F.lit(step)).limit(1 - is_delete)
                )
            }
        )
        expected[project] = None if is_delete else step
    expected = [row for row in expected.items() if row[1] is not None]
    assert_rows_equal(store.read("t"), expected)
    assert_rows_equal(store.read("t", list(map(str, range(11)))), expected)
    assert len({Path(file).parents[2] for file in store.read("t").inputFiles()}) <= 5


def test_small_upserts_do_not_rewrite_initial_or_large_loads(spark, store):
    def upsert_projects(df):
        store.commit({"t": Load.replacing(df.select("project").distinct(), df)})

    upsert_projects(spark.range(30).selectExpr("string(id) AS project", "id AS value"))
    upsert_projects(
        spark.range(300_000).selectExpr(
            "'programme' AS project", "xxhash64(id) AS value"
        )
    )
    original_files = set(store.read("t").inputFiles())
    for project in range(20):
        upsert_projects(spark.sql(f"SELECT '{project}' AS project, -1L AS value"))
        files = set(store.read("t").inputFiles())
        assert (
            original_files < files
            and len({Path(file).parents[2] for file in files}) <= 5
        )

    small_projects_df = store.read("t").filter("project != 'programme'")
    assert_rows_equal(
        small_projects_df,
        [(str(project), -1 if project < 20 else project) for project in range(30)],
    )
    assert store.read("t", ["programme"]).count() == 300_000


def test_concurrent_non_conflicting_commits_are_not_lost(spark, store):
    runtime.run_concurrently(
        spark, (partial(store.commit, {}, {f"job {n}": n}) for n in range(24))
    )
    assert [store.mark(f"job {n}") for n in range(24)] == list(range(24))


def test_rejects_schema_mismatch_key_mismatch_and_unknown_table(store, rows):
    store.commit({"t": Load.replacing(rows().select("project"), rows())})
    with pytest.raises(ValueError, match="takes rows of"):
        store.commit({"t": Load.appended(rows().drop("value"))})
    with pytest.raises(ValueError, match="replaced by"):
        store.commit({"t": Load.replacing(rows(), rows())})
    with pytest.raises(LookupError):
        store.read("other")


def test_reads_latest_of_many_commits(store):
    for commit_no in range(20):
        store.commit({}, {"number": commit_no})
        assert store.mark("number") == commit_no


def test_job_drops_only_its_own_intermediate_tables(spark, rows):
    shared_dir = Path(runtime.shared_folder(spark))
    existing_df = runtime.materialize(rows(("a", 1)))
    existing_paths = set(shared_dir.rglob("step-*"))
    with runtime.drops_intermediates():
        runtime.materialize_all(existing_df, existing_df)
        assert len(set(shared_dir.rglob("step-*")) - existing_paths) == 2
    assert set(shared_dir.rglob("step-*")) == existing_paths
    assert_rows_equal(existing_df, [("a", 1)])


def test_local_session_temp_dir_is_removed_on_exit():
    script = """if True:
        from pathlib import Path
        from types import SimpleNamespace
        from plumbline import runtime
        folders = [None]
        local = SimpleNamespace(master="local", getCheckpointDir=folders.pop, setCheckpointDir=folders.append)
        folder = runtime.shared_folder(SimpleNamespace(conf={}, sparkContext=local))
        Path(folder, "step").touch()
        print(folder)
    """
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(runtime.__file__).parents[1]
    )
    assert (
        "plumbline-" in stdout.decode() and not Path(stdout.decode().strip()).exists()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
