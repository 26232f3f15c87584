"""Schemas, constraints and storage for the eight warehouse tables that back the dashboards."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.functions.dates import to_utc
from plumbline.functions.text import build_error_message
from plumbline.operators.relational import create_empty_df, union_by_name
from plumbline.sources.store import Load, CommitMetadata, Projects, TableStore


@dataclass(frozen=True)
class TableSpec:
    """Table definition: DDL schema, non-nullable columns, default values and unique key."""

    columns: str
    required: tuple[str, ...] = ("project",)
    defaults: Mapping[str, object] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    def schema(self) -> StructType:
        """Parse the column DDL into a Spark schema."""
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame, imported_at: datetime) -> DataFrame:
        """Cast ``df`` to the schema, fill nulls with defaults and deduplicate on the unique key, if any.

        Adds a ``refusal`` column with the validation error, or null for valid rows.
        """
        dtypes = {
            column.name: column.dataType.simpleString() for column in self.schema()
        }
        source_exprs = {
            **dict.fromkeys(dtypes, "NULL"),
            **{name: name for name in df.columns},
        }
        casts = (
            f"try_cast({source_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in dtypes.items()
        )
        defaults = {"imported_at": imported_at, **self.defaults}
        filled_df = df.selectExpr(*casts).withColumns(
            {
                name: F.coalesce(name, F.lit(value))
                for name, value in defaults.items()
                if name in dtypes
            }
        )
        deduplicated_df = (
            filled_df.dropDuplicates(list(self.unique)) if self.unique else filled_df
        )
        null_checks = {name: F.isnull(name) for name in self.required}
        return deduplicated_df.withColumn(
            "refusal", build_error_message("must not be null", null_checks)
        )


TABLES = {
    "sprint_tasks": TableSpec(
        """project string, doc_name string, sprint string, task string, task_id bigint,
        wbs string, resource_names string, discipline string, critical string, issued boolean,
        snapshot_date date, imported_at timestamp""",
        required=("project", "doc_name"),
        defaults={"issued": False},
        unique=("project", "doc_name", "sprint", "task"),
    ),
    "kpis": TableSpec(
        """project string, snapshot_date date, ref_date date, file_path string, documents bigint,
        adherence double, issue_ratio double, approval_ratio double, imported_at timestamp"""
    ),
    "curve": TableSpec(
        """project string, row_no bigint, snapshot_date date, curve_date date,
        issue_planned_cum bigint, issue_actual_cum bigint,
        approval_planned_cum bigint, approval_actual_cum bigint,
        issue_planned_ratio double, issue_actual_ratio double,
        approval_planned_ratio double, approval_actual_ratio double, imported_at timestamp"""
    ),
    "discipline_summary": TableSpec(
        """project string, snapshot_date date, discipline string, issue_total bigint,
        issue_done bigint, review_done bigint, comment_done bigint, approval_done bigint,
        issue_ratio double, approval_ratio double, imported_at timestamp"""
    ),
    "resource_load": TableSpec(
        """project string, row_no bigint, col_no int, resource_name string, ordinal bigint,
        kind string, grain string, period_label string, hours double, imported_at timestamp""",
        required=("project", "resource_name", "kind"),
    ),
    "integrated_schedule": TableSpec(
        """row_no bigint, project string, activity string, owner_name string,
        baseline_start date, baseline_finish date, actual_start date, actual_finish date,
        completion double, imported_at timestamp"""
    ),
    "resource_kpis": TableSpec(
        """kpi_id bigint, project string, discipline string, hour_deviation double,
        scope_growth double""",
        required=("kpi_id",),
    ),
    "actions": TableSpec(
        """action_id bigint, project string, doc_name string, sprint string, stage string,
        status string, user_name string, acted_at timestamp, exported_at timestamp""",
        required=("action_id", "project", "doc_name", "stage", "status", "acted_at"),
    ),
}
# These tables are loaded from the same report, so they are always updated together.
REPORT_TABLES = ("kpis", "discipline_summary", "curve", "sprint_tasks")


class Warehouse(TableStore):
    """Table store that enforces the schemas and constraints in ``TABLES`` on every load.

    Other tables, such as quarantined input and audits, are written without validation.
    """

    def create(self) -> list[str]:
        """Create any tables that do not exist yet and return their names."""
        return self.declare({name: spec.schema() for name, spec in TABLES.items()})

    def commit(
        self, loads: Mapping[str, Load], metadata: CommitMetadata | None = None
    ) -> None:
        """Conform and timestamp the rows, quarantine invalid ones and commit the rest."""
        now = to_utc()
        conformed_loads = {
            name: dataclasses.replace(load, rows=TABLES[name].conform(load.rows, now))
            for name, load in loads.items()
            if name in TABLES
        }
        super().commit({**loads, **conformed_loads}, metadata)

    def clear(self, name: str) -> None:
        """Truncate a declared table, preserving its schema so it stays readable."""
        self.replace({name: create_empty_df(self.spark, TABLES[name].schema())})

    def audit(
        self, names: Iterable[str] = tuple(TABLES), projects: Projects | None = None
    ) -> DataFrame:
        """Read the stored tables back and count rows per table and project."""
        combined_df = union_by_name(
            self.read(name, projects).select(F.lit(name).alias("table_name"), "project")
            for name in names
        )
        return combined_df.groupBy("table_name", "project").agg(
            F.count("*").alias("stored_rows")
        )

    def overview(self) -> DataFrame:
        """Return row and distinct project counts for each declared table, including empty ones."""
        return union_by_name(
            self.read(name).selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS stored_rows",
                "count(DISTINCT project) AS projects",
            )
            for name in TABLES
        )
