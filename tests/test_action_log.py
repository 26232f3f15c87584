"""Test recording, exporting and clearing actions, using synthetic requests and actions."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from plumbline.plans import action_log
from plumbline.runtime import get_target_parallelism
from plumbline.sources.folders import Folder
from plumbline.sources.store import ConflictError
from plumbline.sources.warehouse import Warehouse
from tests.results import assert_rows_equal, collect_rows
from tests.tables import to_dataframe

MONDAY, TUESDAY, WEDNESDAY = (
    datetime(2026, 6, day, 18, tzinfo=timezone.utc) for day in (8, 9, 10)
)


@pytest.fixture
def warehouse(spark, tmp_path):
    base_action = {
        "doc_name": ' a,"b"\n',
        "stage": "Comentario",
        "status": "Atendido",
        "acted_at": MONDAY,
    }
    actions = [
        {**base_action, "action_id": 1, "project": "A", "exported_at": MONDAY},
        {**base_action, "action_id": 2, "project": "A"},
        {**base_action, "action_id": 3, "project": "B"},
    ]
    store = Warehouse(spark, str(tmp_path / "warehouse"))
    kpis_df = to_dataframe(spark, "resource_kpis", [{"kpi_id": 1}])
    store.replace(
        {
            "actions": to_dataframe(spark, "action_log", actions),
            "resource_kpis": kpis_df,
        }
    )
    return store


def read_export_timestamps(warehouse: Warehouse):
    return warehouse.read("actions").select("action_id", "exported_at")


def test_requests_are_recorded_idempotently_or_rejected_with_reason(spark, warehouse):
    base_request = {
        "route": "/emitir",
        "project": "C",
        "doc_name": "",
        "sprint": "",
        "sent_at": TUESDAY,
    }
    requests = [
        {**base_request, "request_id": 3},
        {**base_request, "request_id": 4},
        {**base_request, "request_id": 4},
        {**base_request, "request_id": 5, "route": "/atender_comentario"},
        {**base_request, "request_id": 6, "sprint": None},
        {**base_request, "request_id": 7, "route": "/apagar", "project": None},
    ]
    for _ in range(2):
        action_log.record_actions(
            warehouse, to_dataframe(spark, "action_requests", requests)
        )
    assert_rows_equal(
        warehouse.read("actions")
        .filter("action_id >= 3")
        .select("action_id", "project", "sprint", "status"),
        [
            (3, "B", None, "Atendido"),
            (4, "C", "", "Emitido"),
            (5, "C", None, "Atendido"),
        ],
    )
    assert_rows_equal(
        warehouse.read("rejected_requests").select("request_id", "reason"),
        [
            (6, "invalid request: no sprint"),
            (7, "invalid request: unknown route, no project"),
        ],
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_export_includes_and_preserves_previous_export_timestamps(
    warehouse, tmp_path, file_format
):
    first = action_log.export_actions(
        warehouse, str(tmp_path), ["A"], TUESDAY, file_format
    )
    assert_rows_equal(
        first.rows.select("action_id", "exported_at"), [(1, MONDAY), (2, None)]
    )
    assert_rows_equal(first.rows.select("doc_name").distinct(), [(' a,"b"\n',)])
    assert_rows_equal(
        read_export_timestamps(warehouse), [(1, MONDAY), (2, TUESDAY), (3, None)]
    )

    second = action_log.export_actions(
        warehouse, str(tmp_path), None, WEDNESDAY, file_format
    )
    partition_names = {path.name for path in Path(second.folder).glob("export_of=*")}
    assert partition_names == {
        "export_of=A-6dcd4ce23d88e2ee",
        "export_of=B-ae4f281df5a5d0ff",
    }
    assert_rows_equal(
        second.rows.select("action_id", "exported_at"),
        [(1, MONDAY), (2, TUESDAY), (3, None)],
    )
    assert_rows_equal(
        read_export_timestamps(warehouse), [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)]
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_bulk_export_avoids_per_partition_commits_and_limits_tasks(
    spark, warehouse, tmp_path, monkeypatch, file_format
):
    replicated_df = warehouse.read("actions").crossJoin(spark.range(200))
    unique_key_exprs = {
        "project": F.expr("project || id"),
        "action_id": F.expr("action_id + 10 * id"),
    }
    warehouse.replace({"actions": replicated_df.withColumns(unique_key_exprs)})
    expected = collect_rows(
        warehouse.read("actions").select(*action_log.EXPORT_COLUMNS)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda *_: pytest.fail("folders were committed one by one"),
    )

    export = action_log.export_actions(
        warehouse, str(tmp_path), None, TUESDAY, file_format
    )

    assert len(list(Path(export.folder).glob("export_of=*"))) == 400
    assert_rows_equal(export.rows, expected)
    assert export.rows.select(
        F.spark_partition_id()
    ).distinct().count() <= get_target_parallelism(spark)


def test_export_supports_filesystems_only_spark_can_access(
    warehouse, tmp_path, configure
):
    configure("fs.viewfs.mounttable.actions.link./out", tmp_path.as_uri())
    export = action_log.export_actions(warehouse, "viewfs://actions/out", None, TUESDAY)
    assert_rows_equal(
        export.rows.select("action_id", "exported_at"),
        [(1, MONDAY), (2, None), (3, None)],
    )


def test_csv_export_is_byte_identical_across_filesystems(
    warehouse, tmp_path, configure
):
    configure("fs.viewfs.mounttable.texts.link./out", tmp_path.as_uri())
    exported_df = warehouse.read("actions").filter("action_id = 1")
    warehouse.replace({"actions": exported_df.withColumn("sprint", F.lit(""))})
    for output_folder in (str(tmp_path), "viewfs://texts/out"):
        action_log.export_actions(warehouse, output_folder, None, TUESDAY, "csv")
    first, second = (
        file.read_bytes() for file in tmp_path.glob("2026*/export_of=*/*.csv")
    )
    assert first == second


def test_failed_export_leaves_timestamps_unchanged(warehouse, tmp_path):
    (tmp_path / "not a folder").write_text("")
    with pytest.raises(Exception, match="not a folder"):
        action_log.export_actions(
            warehouse, str(tmp_path / "not a folder"), None, TUESDAY
        )
    assert_rows_equal(
        read_export_timestamps(warehouse), [(1, MONDAY), (2, None), (3, None)]
    )


def test_export_does_not_revert_concurrent_clear(warehouse, tmp_path, monkeypatch):
    original_publish = Folder.publish_revision

    def publish_and_clear(*args):
        published = original_publish(*args)
        action_log.clear_actions(warehouse)
        return published

    monkeypatch.setattr(Folder, "publish_revision", publish_and_clear)
    with pytest.raises(ConflictError):
        action_log.export_actions(warehouse, str(tmp_path), None, TUESDAY)
    assert warehouse.read("actions").isEmpty()


def test_clear_truncates_only_the_action_log(warehouse):
    schema = warehouse.read("actions").schema
    action_log.clear_actions(warehouse)
    assert (
        warehouse.read("actions").isEmpty()
        and warehouse.read("actions").schema == schema
    )
    assert warehouse.read("resource_kpis").count() == 1
