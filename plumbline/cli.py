"""Command-line interface: one subcommand per job, with options derived from the job's parameters."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from plumbline import queries
from plumbline.config import (
    MATCHING_RULES,
    SCHEDULE_RULES,
    MatchingRules,
    ScheduleRules,
)
from plumbline.operators import learning
from plumbline.plans import (
    action_log,
    comparison,
    dashboards,
    handover,
    history,
    ingestion,
    loading,
    published,
    reconciliation,
    refresh,
    training,
)
from plumbline.queries.dashboards import listed_comments
from plumbline.queries.history import load_current_snapshots
from plumbline.runtime import build_session
from plumbline.sources.exports import Export
from plumbline.sources.inputs import read_input, stream_input
from plumbline.sources.share import stream_share
from plumbline.sources.store import TableStore
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming import actions as action_streams
from plumbline.streaming import schedules as schedule_streams

MODEL_SPECS = {
    "late-issue-risk": learning.LATE_ISSUE_RISK,
    "stage-duration": learning.STAGE_DURATION,
    "discipline": learning.DISCIPLINE_FROM_TITLE,
}
# Stream name -> (input table, function that starts the streaming query).
STREAMS = {
    "requests": ("action_requests", action_streams.follow_requests),
    "pending-comments": ("action_log", action_streams.follow_pending_comments),
    "sprint-activity": ("action_log", action_streams.follow_sprint_activity),
    "document-states": ("action_log", action_streams.follow_document_states),
    "schedule-kpis": ("schedule_tasks", schedule_streams.follow_schedule_kpis),
    "reports": ("workbook_files", schedule_streams.follow_reports),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` package, keyed by name."""
    module_names = (
        module_info.name for module_info in pkgutil.iter_modules(queries.__path__)
    )
    modules = [
        importlib.import_module(f"plumbline.queries.{n}")
        for n in module_names
        if not n.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _import_grids(
    spark: SparkSession, input_folder: str, warehouse_folder: str
) -> Warehouse:
    """Load each project's grid of planned and actual hours into the warehouse."""
    return loading.import_resource_grids(
        read_input(spark, input_folder, "sheet_cells"), warehouse_folder
    )


def _reconcile(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    matching_rules: MatchingRules = MATCHING_RULES,
) -> TableStore:
    """Merge the supplier's durations, dates and links into the master schedules."""
    inputs = reconciliation.Plans.read(spark, input_folder)
    return reconciliation.reconcile_schedules(inputs, output_folder, matching_rules)


def _reconcile_sheets(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    matching_rules: MatchingRules = MATCHING_RULES,
) -> TableStore:
    """Reconcile the schedule workbooks of an ingested share and output each master sheet in full."""
    register, cells = (
        read_input(spark, input_folder, name)
        for name in ("doc_register", "sheet_cells")
    )
    master = cells.filter("book_kind = 'master'")
    supplier = cells.filter("book_kind = 'supplier'")
    return reconciliation.reconcile_sheets(
        register, master, supplier, output_folder, matching_rules
    )


def _export_master(
    spark: SparkSession, reconciled_folder: str, output_folder: str
) -> str:
    """Export each reconciled master sheet as a single CSV file for the planners."""
    cells = TableStore(spark, reconciled_folder).read("master_cells")
    return handover.export_updated_master(cells, output_folder)


def _panels(
    spark: SparkSession, input_folder: str, output_folder: str, ref_date: date
) -> TableStore:
    """Publish the dashboard built from the manually maintained panel workbooks."""
    cells = read_input(spark, input_folder, "sheet_cells")
    return dashboards.workbook_dashboard(cells, output_folder, ref_date)


def _record_actions(
    spark: SparkSession, input_folder: str, warehouse_folder: str
) -> None:
    """Append each pending request to the action log exactly once."""
    requests = read_input(spark, input_folder, "action_requests")
    action_log.record_actions(Warehouse(spark, warehouse_folder), requests)


def _export_actions(
    spark: SparkSession,
    warehouse_folder: str,
    output_folder: str,
    projects: Sequence[str] | None = None,
    run_time: datetime | None = None,
    file_format: str = "csv",
) -> Export:
    """Export the action log for the planners and timestamp the rows exported for the first time."""
    warehouse = Warehouse(spark, warehouse_folder)
    return action_log.export_actions(
        warehouse, output_folder, projects, run_time, file_format
    )


def _clear_actions(spark: SparkSession, warehouse_folder: str) -> None:
    """Empty the action log to start a new cycle."""
    action_log.clear_actions(Warehouse(spark, warehouse_folder))


def _merge_snapshots(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
) -> None:
    """Merge schedule snapshots into the table of each milestone's latest state."""
    snapshots = read_input(spark, input_folder, "schedule_tasks")
    history.merge_snapshots(
        Warehouse(spark, warehouse_folder), snapshots, schedule_rules
    )


def _milestone_history(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
) -> None:
    """Rebuild the milestone version history table from all snapshots."""
    snapshots = read_input(spark, input_folder, "schedule_tasks")
    history.publish_milestone_history(
        Warehouse(spark, warehouse_folder), snapshots, schedule_rules
    )


def _build_examples(
    spark: SparkSession,
    model: str,
    input_folder: str,
    test_from: date | None,
    rules: ScheduleRules,
) -> DataFrame:
    if model == "discipline":
        return learning.build_discipline_examples(
            read_input(spark, input_folder, "doc_register")
        )
    build_fn = (
        learning.late_issue_examples
        if model == "late-issue-risk"
        else learning.duration_examples
    )
    return build_fn(load_current_snapshots(spark, input_folder, rules), test_from)


def _train(
    spark: SparkSession,
    model: str,
    input_folder: str,
    output_folder: str,
    test_from: date | None = None,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
) -> training.Training:
    """Train a model, evaluate it on held-out rows and save it."""
    if test_from is None and model != "discipline":
        raise SystemExit(
            f"{model} needs --test-from, or no rows would be left to measure it on"
        )
    examples = _build_examples(spark, model, input_folder, test_from, schedule_rules)
    return training.train_model(MODEL_SPECS[model], examples, output_folder)


def _score(
    spark: SparkSession,
    model: str,
    input_folder: str,
    model_folder: str,
    output_folder: str,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
) -> TableStore:
    """Apply a saved model and publish its predictions as the ``scores`` table."""
    examples = _build_examples(
        spark, model, input_folder, date.max, schedule_rules
    ).drop("split")
    store = TableStore(spark, output_folder)
    store.replace(
        {
            "scores": training.score_with_stored_model(
                MODEL_SPECS[model], examples, model_folder
            )
        }
    )
    return store


def _follow(
    spark: SparkSession,
    stream: str,
    input_folder: str,
    warehouse_folder: str,
    ref_date: date | None = None,
    interval: str | None = None,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
) -> None:
    """Update a streaming table from new input files, once or continuously."""
    table, start_stream = STREAMS[stream]
    inputs = [stream_input(spark, input_folder, table)]
    if stream == "pending-comments":
        inputs.append(
            listed_comments(
                spark, input_folder, ref_date or date.today(), schedule_rules
            )
        )
    options = {"rules": schedule_rules} if stream == "schedule-kpis" else {}
    start_stream(
        *inputs, Warehouse(spark, warehouse_folder), interval, **options
    ).awaitTermination()


def _follow_share(
    spark: SparkSession,
    share_root: str,
    warehouse_folder: str,
    interval: str | None = None,
) -> None:
    """Load new report workbooks from the file share, once or continuously."""
    warehouse = Warehouse(spark, warehouse_folder)
    schedule_streams.follow_reports(
        stream_share(spark, share_root), warehouse, interval
    ).awaitTermination()


def _audit(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Count the rows and projects of each warehouse table."""
    return Warehouse(spark, warehouse_folder).overview()


def _compact(spark: SparkSession, warehouse_folder: str, table: str) -> None:
    """Compact a stored table into a single load, dropping superseded rows."""
    TableStore(spark, warehouse_folder).compact(table)


def _unused_loads(spark: SparkSession, warehouse_folder: str) -> str:
    """List the load folders that no stored table or dashboard references, without deleting them."""
    stores = TableStore(spark, warehouse_folder), dashboards.open_dashboard_store(
        spark, warehouse_folder
    )
    return "\n".join(folder for store in stores for folder in store.unused_loads())


def _query(
    spark: SparkSession,
    query: str,
    input_folder: str,
    output_folder: str | None = None,
    ref_date: date | None = None,
) -> DataFrame | None:
    """Show the first rows of a named query, or write the full result to a new Parquet folder."""
    query_fn = discover_queries()[query]
    if ref_date and "ref_date" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{query} takes no reference date")
    result = query_fn(
        spark, input_folder, **({"ref_date": ref_date} if ref_date else {})
    )
    return result.write.parquet(output_folder) if output_folder else result


COMMANDS = {
    "ingest": ingestion.ingest_share,
    "ingest-schedules": ingestion.ingest_schedule_workbooks,
    "compare": comparison.compare_schedules,
    "compare-share": comparison.compare_share,
    "reconcile": _reconcile,
    "reconcile-sheets": _reconcile_sheets,
    "export-master": _export_master,
    "create-warehouse": loading.create_warehouse,
    "load-reports": loading.load_warehouse,
    "load-comparison": published.load_published_comparison,
    "import-grids": _import_grids,
    "import-timeline": loading.import_integrated_schedule,
    "refresh": refresh.weekly_refresh,
    "refresh-projects": refresh.refresh_projects,
    "publish": dashboards.warehouse_dashboards,
    "dashboard": dashboards.project_dashboard,
    "portfolio": dashboards.portfolio_dashboard,
    "documents": dashboards.dashboard_documents,
    "export-pages": handover.export_dashboard_pages,
    "panels": _panels,
    "record-actions": _record_actions,
    "export-actions": _export_actions,
    "clear-actions": _clear_actions,
    "merge-snapshots": _merge_snapshots,
    "milestone-history": _milestone_history,
    "train": _train,
    "score": _score,
    "follow": _follow,
    "follow-share": _follow_share,
    "audit": _audit,
    "unused-loads": _unused_loads,
    "compact": _compact,
    "query": _query,
}


def _rules_file(kind: type, path: str) -> MatchingRules | ScheduleRules:
    try:
        return kind.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _project_dates(text: str) -> dict[str, date]:
    pairs = (entry.rsplit("=", 1) for entry in text.split(","))
    return {project: date.fromisoformat(date_str) for project, date_str in pairs}


def _build_argument_specs() -> dict[str, dict]:
    """Return the argparse settings for each job parameter. Unlisted parameters keep their defaults."""
    date_spec = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {
        "share_root": {
            "help": "the planning share: a folder tree, or a .parquet table of its files"
        },
        "input_folder": {"help": "the folder of input tables"},
        "output_folder": {"help": "where results are published"},
        "warehouse_folder": {"help": "the warehouse's folder"},
        "report_folder": {"help": "the folder that comparisons were published to"},
        "reconciled_folder": {"help": "the folder that reconcile-sheets wrote to"},
        "model_folder": {"help": "the folder that a training published"},
        "ref_date": {**date_spec, "help": "the day that figures are reported for"},
        "project_dates": {
            "type": _project_dates,
            "help": "own reference dates: P1=2026-06-08,P2=2026-06-09",
        },
        "snapshots_until": {**date_spec, "help": "ignore later snapshots"},
        "run_date": {**date_spec, "help": "the day that names the report"},
        "test_from": {
            **date_spec,
            "help": "outcomes from this day on test a schedule model",
        },
        "run_time": {
            "type": datetime.fromisoformat,
            "help": "the export's time; UTC unless it says",
        },
        "run_id": {"help": "give a stopped run's id again to skip its finished steps"},
        "projects": {
            "nargs": "+",
            "help": "the projects to work on; if optional, by default all",
        },
        "members": {"nargs": "+", "help": "the portfolio's projects; by default, all"},
        "schedule_rules": {
            "type": partial(_rules_file, ScheduleRules),
            "help": "a JSON file of such rules",
        },
        "matching_rules": {
            "type": partial(_rules_file, MatchingRules),
            "help": "a JSON file of such rules",
        },
        "with_documents": {
            "action": "store_true",
            "help": "also publish the JSON documents",
        },
        "file_format": {"choices": list(action_log.EXPORT_OPTIONS)},
        "interval": {
            "help": "keep running, with a batch every such interval, as in '1 minute'"
        },
        "model": {"choices": list(MODEL_SPECS)},
        "stream": {"choices": list(STREAMS)},
        "table": {"help": "the table's name"},
        "query": {
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "a result, as listed below",
        },
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="plumbline", description="Project controls on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    arg_specs = _build_argument_specs()
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        for param in inspect.signature(job).parameters.values():
            if param.name in arg_specs:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    required=param.default is param.empty,
                    default=argparse.SUPPRESS,
                    **arg_specs[param.name],
                )
    query_help = "\n".join(
        f"  {name:28}{_get_docstring_summary(query)}"
        for name, query in sorted(discover_queries().items())
    )
    subparsers.choices["query"].epilog = f"results:\n{query_help}"
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result or output location."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("plumbline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = COMMANDS[args.pop("command")](spark, **args)
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, TableStore):
        print(f"{result.root}: {', '.join(result.tables())}")
    elif result is not None:
        print(getattr(result, "folder", result))
