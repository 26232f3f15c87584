"""Streaming jobs for dashboard requests and the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumbline.operators import actions
from plumbline.operators.relational import lookup_join, create_empty_df
from plumbline.plans.action_log import record_actions
from plumbline.runtime import materialize
from plumbline.sources.store import Load, TableStore
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming.runner import start_stream


def follow_requests(
    requests: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append valid requests to the warehouse's action log and invalid ones to ``rejected_requests``.

    Requests are deduplicated against the IDs already in the log, which catches arbitrarily late
    redeliveries without accumulating streaming state.
    """
    warehouse.create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        record_actions(warehouse, batch_df)

    return start_stream(requests, warehouse, "actions", process_batch, interval)


def follow_pending_comments(
    log: DataFrame, listed: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``pending_comments`` for the projects in ``listed``.

    Answer counts are kept in streaming state, and each batch overwrites the affected projects.
    The counts are also persisted so that a restart with new schedules can rebuild the whole table.
    """
    counts_df = actions.answer_counts(log)
    is_resumed = "answer_counts" in store.tables()
    stored_df = (
        store.read("answer_counts")
        if is_resumed
        else create_empty_df(store.spark, counts_df.schema)
    )
    store.replace({"pending_comments": actions.pending_comments(listed, stored_df)})
    listed_counts_df = store.read("pending_comments").select("project", "listed")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(batch_df)
        projects_df = updates_df.select("project")
        pending_df = actions.pending_comments(
            listed_counts_df.join(projects_df, "project"), updates_df
        )
        store.commit(
            {
                "pending_comments": Load.replacing(projects_df, pending_df),
                "answer_counts": Load.replacing(projects_df, updates_df),
            }
        )

    return start_stream(counts_df, store, "pending_comments", process_batch, interval)


def follow_sprint_activity(
    log: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert weekly aggregates into ``sprint_activity``. Late actions update the week they occurred in."""
    activity_df = actions.sprint_activity(log)
    store.declare({"sprint_activity": activity_df.schema})

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(batch_df)
        keys_df = updates_df.select("project", "week_end")
        store.commit({"sprint_activity": Load.replacing(keys_df, updates_df)})

    return start_stream(activity_df, store, "sprint_activity", process_batch, interval)


def follow_document_states(
    log: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``document_states``.

    A late-arriving issue action can make any stored answer the first one after the issue, so all
    answer timestamps must be retained. They are stored in ``answer_times`` because a single state
    row per document would grow too large for a very active document. Counts are additive, so the
    batch ID is committed with them and replayed batches are skipped.
    """
    empty_log_df = create_empty_df(store.spark, log.schema)
    empty_answers_df = actions.answer_times(empty_log_df)
    empty_states_df = actions.document_states(
        actions.build_action_counts(empty_log_df), empty_answers_df
    )
    store.declare(
        {
            "document_states": empty_states_df.schema,
            "answer_times": empty_answers_df.schema,
        }
    )
    batch_id_key = "stream:document_states"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pinned_store = store.pinned()
        last_batch_id = pinned_store.mark(batch_id_key)
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        new_counts_df = actions.build_action_counts(batch_df)
        keys_df = new_counts_df.select(*actions.DOCUMENT).distinct()

        def read_matching_rows(table: str) -> DataFrame:
            return lookup_join(
                pinned_store.read(table, keys_df),
                keys_df,
                actions.DOCUMENT,
                "left_semi",
            )

        answers_df = actions.answer_times(batch_df)
        stored_counts_df = read_matching_rows("document_states").select(
            *new_counts_df.columns
        )
        totals_df = materialize(
            actions.merge_action_counts(new_counts_df.union(stored_counts_df))
        )
        states_df = actions.document_states(
            totals_df, answers_df.union(read_matching_rows("answer_times"))
        )
        loads = {
            "document_states": Load.replacing(keys_df, states_df),
            "answer_times": Load.appended(answers_df),
        }
        pinned_store.commit(loads, {batch_id_key: batch_id})

    return start_stream(log, store, "document_states", process_batch, interval)
