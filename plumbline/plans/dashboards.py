"""Build and publish the datasets for the project and portfolio dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.config import SCHEDULE_RULES, ScheduleRules
from plumbline.operators import (
    actions,
    curves,
    dashboard,
    panels,
    progress,
    resources,
    sprints,
    timeline,
)
from plumbline.operators.documents import (
    DOCUMENT_KEY,
    DocumentSection,
    build_json_documents,
)
from plumbline.operators.sheets import select_workbook_cells
from plumbline.plans.comparison import (
    ProjectDates,
    Schedules,
    build_progress_tables,
    resolve_reference_dates,
)
from plumbline.runtime import (
    run_concurrently,
    drops_intermediates,
    materialize,
    materialize_all,
)
from plumbline.sources.inputs import read_input, read_optional_input
from plumbline.sources.store import (
    Load,
    CommitMetadata,
    Projects,
    TableStore,
    filter_by_projects,
)
from plumbline.sources.warehouse import TABLES, Warehouse
from plumbline.vocabulary import PORTFOLIO, UNASSIGNED_PROJECT

# The warehouse tables plus ``financial_progress``, keyed by name.
Tables = Mapping[str, DataFrame]

# JSON document sections and their sort columns. Sections without sort columns are objects rather than arrays.
PROJECT_SECTIONS = {
    "cards": (),
    "funnels": (),
    "curve_series": (),
    "discipline_series": (),
    "resource_axes": (),
    "disciplines": ("discipline",),
    "worklists": ("sprint", "stage", "item_no"),
    "acted_documents": ("list_name", "action_id"),
    "resource_matrices": ("grain", "resource_name", "kind"),
    "resource_kpis": ("kpi_id",),
    "timeline": ("line_no",),
}
PORTFOLIO_SECTIONS = {
    "menu": ("menu_no",),
    "members": ("member",),
    "timeline": ("line_no",),
}


def project_datasets(
    tables: Tables, rules: ScheduleRules = SCHEDULE_RULES
) -> dict[str, DataFrame]:
    """Build all project dashboard datasets. The KPI cards are derived from the same DataFrames as the rest."""
    projects = tables["kpis"]
    summary = tables["discipline_summary"]
    resource_load = tables["resource_load"]
    as_of, worklists, ordered_timeline = run_concurrently(
        projects.sparkSession,
        [
            lambda: materialize(curves.get_curve_as_of(tables["curve"])),
            lambda: sprints.stage_worklists(tables["sprint_tasks"], rules),
            lambda: timeline.integrated_timeline(tables["integrated_schedule"]),
        ],
    )
    funnels = dashboard.compute_approval_funnel(projects, summary)
    pending = actions.pending_comments(
        actions.count_listed_comments(projects, tables["sprint_tasks"]),
        actions.answer_counts(tables["actions"]),
    )
    health = resources.resource_health(projects, resource_load)
    disciplines = dashboard.add_expected_counts(summary, as_of)
    return {
        "cards": dashboard.build_kpi_cards(
            projects, as_of, pending, funnels, tables["financial_progress"], health
        ),
        "funnels": funnels,
        "worklists": worklists,
        "acted_documents": actions.acted_documents(tables["actions"]),
        "disciplines": disciplines,
        "discipline_series": dashboard.build_discipline_chart_series(disciplines),
        "curve_series": curves.build_curve_chart_series(tables["curve"]),
        "resource_matrices": resources.resource_matrix(resource_load),
        "resource_axes": resources.resource_axes(resource_load),
        "resource_kpis": resources.clean_resource_kpi_entries(tables["resource_kpis"]),
        "timeline": ordered_timeline,
    }


def build_portfolio_datasets(tables: Tables, members: Projects) -> dict[str, DataFrame]:
    """Build the portfolio's project ``menu`` and the summary of its ``members``."""
    menu = dashboard.build_project_menu(tables["kpis"])
    if not isinstance(members, DataFrame):
        members = menu.sparkSession.createDataFrame(
            [(member,) for member in members], "project string"
        )
    summary = dashboard.build_portfolio_summary(
        members, menu, tables["discipline_summary"], tables["curve"]
    )
    return {"menu": menu, "members": summary}


def get_default_members(projects: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the default portfolio members: ``projects`` plus every project that has ``activities``."""
    return projects.select("project").union(timeline.list_timeline_projects(activities))


def build_dashboard_documents(projects: DataFrame, datasets: Tables) -> DataFrame:
    """Build the dashboard JSON for each of ``projects`` and for the portfolio, distinguished by ``scope``.

    A project document contains only that project's timeline rows. The menu and full timeline are stored
    once in the portfolio document, since a copy per project would grow quadratically with portfolio size.
    """
    spark = projects.sparkSession
    portfolio_key = F.lit(PORTFOLIO).alias("project")
    datasets = {**datasets, "cards": materialize(datasets["cards"])}
    project_sections = {
        name: DocumentSection(datasets[name], order)
        for name, order in PROJECT_SECTIONS.items()
    }
    project_sections["kpis"] = DocumentSection(
        dashboard.select_page_kpis(datasets["cards"])
    )
    portfolio_sections = {
        name: DocumentSection(
            datasets[name]
            .withColumnRenamed("project", "member")
            .select(portfolio_key, "*"),
            order,
        )
        for name, order in PORTFOLIO_SECTIONS.items()
    }
    project_docs, portfolio_docs = run_concurrently(
        spark,
        [
            lambda: build_json_documents("project", projects, project_sections),
            lambda: build_json_documents(
                "portfolio", spark.range(1).select(portfolio_key), portfolio_sections
            ),
        ],
    )
    return project_docs.union(portfolio_docs)


def open_dashboard_store(spark: SparkSession, warehouse_folder: str) -> TableStore:
    """Open the store of published dashboards in the warehouse's ``dashboards`` subfolder."""
    return TableStore(spark, f"{warehouse_folder}/dashboards")


@drops_intermediates()
def warehouse_dashboards(
    spark: SparkSession,
    warehouse_folder: str,
    members: Projects | None = None,
    with_documents: bool = False,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
    marks: CommitMetadata | None = None,
) -> TableStore:
    """Atomically publish the project and portfolio dashboards from the warehouse tables.

    Reports do not include financial progress, so it is 0 in a warehouse loaded only from reports. Previously
    published JSON documents are always refreshed. If another job publishes concurrently, this one fails
    with a ``ConflictError``, since its data may be stale.
    """
    output = open_dashboard_store(spark, warehouse_folder)
    pinned_store = output.pinned()
    tables = _read_warehouse_tables(Warehouse(spark, warehouse_folder).pinned())
    members = _get_stored_members(tables) if members is None else members
    datasets = {
        **project_datasets(tables, schedule_rules),
        **build_portfolio_datasets(tables, members),
    }
    if with_documents or "documents" in pinned_store.tables():
        datasets["documents"] = build_dashboard_documents(tables["kpis"], datasets)
    pinned_store.replace(datasets, marks)
    return output


@drops_intermediates()
def republish_projects(
    warehouse: Warehouse,
    projects: DataFrame,
    members: Projects | None,
    rules: ScheduleRules,
) -> None:
    """Overwrite the published datasets for ``projects`` only, and refresh the portfolio datasets."""
    output = open_dashboard_store(warehouse.spark, warehouse.root).pinned()
    warehouse = warehouse.pinned()
    full_tables = _read_warehouse_tables(warehouse)
    project_tables = _read_warehouse_tables(warehouse, projects)
    datasets = project_datasets(
        {**project_tables, "integrated_schedule": full_tables["integrated_schedule"]},
        rules,
    )
    portfolio = build_portfolio_datasets(
        full_tables, _get_stored_members(full_tables) if members is None else members
    )
    portfolio["timeline"] = datasets.pop("timeline")
    loads = {name: Load.replacing(projects, df) for name, df in datasets.items()}
    if "documents" in output.tables():
        documents = materialize(
            build_dashboard_documents(project_tables["kpis"], {**datasets, **portfolio})
        )
        keys = documents.select(*DOCUMENT_KEY).unionByName(
            projects.withColumn("scope", F.lit("project"))
        )
        loads["documents"] = Load.replacing(keys.distinct(), documents)
    output.commit({**loads, **{name: Load.whole(df) for name, df in portfolio.items()}})


@drops_intermediates()
def project_dashboard(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    ref_date: date,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
    projects: Projects | None = None,
    project_dates: ProjectDates | None = None,
) -> TableStore:
    """Atomically publish all project dashboard datasets directly from the input tables.

    Covers ``projects`` (default: all) as of ``ref_date``, unless overridden in ``project_dates``.
    """
    tables = _compute_tables_from_inputs(
        spark, input_folder, ref_date, schedule_rules, projects, project_dates
    )
    output = TableStore(spark, output_folder)
    output.replace(project_datasets(tables, schedule_rules))
    return output


@drops_intermediates()
def portfolio_dashboard(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    ref_date: date,
    members: Projects | None = None,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
) -> TableStore:
    """Publish the summary of the portfolio's ``members``, the project menu and the timeline."""
    schedules = Schedules.read(spark, input_folder, schedule_rules)
    activities = read_input(spark, input_folder, "integrated_activities")
    members = (
        get_default_members(schedules.projects, activities)
        if members is None
        else members
    )
    comparison = schedules.compared_once(
        *progress.SUMMARY_INPUT_COLUMNS, *curves.CURVE_INPUT_COLUMNS
    )
    tables = {
        "kpis": schedules.projects,
        "discipline_summary": progress.discipline_summary(comparison),
        "curve": curves.s_curve(comparison, ref_date),
    }
    ordered_timeline = timeline.integrated_timeline(
        timeline.parse_activities(activities)
    )
    output = TableStore(spark, output_folder)
    output.replace(
        {**build_portfolio_datasets(tables, members), "timeline": ordered_timeline}
    )
    return output


@drops_intermediates()
def dashboard_documents(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    ref_date: date,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
) -> TableStore:
    """Publish the ``documents`` table: the dashboard JSON for each compared project and for the portfolio."""
    tables = _compute_tables_from_inputs(spark, input_folder, ref_date, schedule_rules)
    members = get_default_members(
        tables["kpis"], read_input(spark, input_folder, "integrated_activities")
    )
    datasets = {
        **project_datasets(tables, schedule_rules),
        **build_portfolio_datasets(tables, members),
    }
    output = TableStore(spark, output_folder)
    output.replace({"documents": build_dashboard_documents(tables["kpis"], datasets)})
    return output


@drops_intermediates()
def workbook_dashboard(
    cells: DataFrame, output_folder: str, cutoff: date
) -> TableStore:
    """Publish ``cards``, ``percent_series`` and ``head_tail`` from each project's manually maintained workbooks."""
    panel_cells = materialize(select_workbook_cells(cells, "panel"))
    output = TableStore(cells.sparkSession, output_folder)
    output.replace(
        {
            "cards": panels.build_panel_cards(
                panel_cells, select_workbook_cells(cells, "weights"), cutoff
            ),
            "percent_series": panels.panel_percent_series(panel_cells),
            "head_tail": panels.select_panel_head_tail(panel_cells),
        }
    )
    return output


def _read_warehouse_tables(
    warehouse: Warehouse, projects: DataFrame | None = None
) -> Tables:
    tables = {name: warehouse.read(name, projects) for name in TABLES}
    if "financial_progress" in warehouse.tables():
        return {
            **tables,
            "financial_progress": warehouse.read("financial_progress", projects),
        }
    return {
        **tables,
        "financial_progress": tables["kpis"].selectExpr(
            "project", "0D AS financial_pct"
        ),
    }


def _get_stored_members(tables: Tables) -> DataFrame:
    assigned_activities = tables["integrated_schedule"].filter(
        F.col("project") != UNASSIGNED_PROJECT
    )
    return get_default_members(tables["kpis"], assigned_activities)


def _compute_tables_from_inputs(
    spark: SparkSession,
    input_folder: str,
    ref_date: date,
    rules: ScheduleRules,
    projects: Projects | None = None,
    project_dates: ProjectDates | None = None,
) -> Tables:
    """Compute the equivalent of the warehouse tables directly from an input folder."""

    def build_schedule_tables() -> Tables:
        schedules = Schedules.read(spark, input_folder, rules, projects)
        ref_dates = resolve_reference_dates(
            schedules.projects, ref_date, project_dates, "snapshot_date"
        )
        register = read_input(spark, input_folder, "doc_register", projects)
        progress_tables = build_progress_tables(schedules, register, ref_dates)
        return dict(zip(progress_tables, materialize_all(*progress_tables.values())))

    def build_other_tables() -> Tables:
        grid_cells = select_workbook_cells(
            read_input(spark, input_folder, "sheet_cells", projects), "grid"
        )
        activities = read_input(spark, input_folder, "integrated_activities")
        return {
            "resource_load": materialize(
                resources.filter_valid_hours(resources.unpivot_grid_hours(grid_cells))
            ),
            "integrated_schedule": timeline.parse_activities(activities),
            "resource_kpis": filter_by_projects(
                read_optional_input(spark, input_folder, "resource_kpis"), projects
            ),
            "actions": filter_by_projects(
                read_optional_input(spark, input_folder, "action_log"), projects
            ),
        }

    schedule_tables, other_tables = run_concurrently(
        spark, [build_schedule_tables, build_other_tables]
    )
    return {**schedule_tables, **other_tables}
