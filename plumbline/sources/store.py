"""Parquet tables with atomic overwrite, append and replace-by-key operations.

Each load is a regular Spark write to a new directory. It becomes visible once a small versioned
manifest references it, and one manifest covers all tables in a commit. A job that fails before
then leaves the tables unchanged, and stored files are never modified or deleted::

    <root>/manifests/00000002/manifest.json
    <root>/<table>/load_id=00000002-<random>/row_state=accepted/project_bucket=3/*.parquet

Writers compact their most recent loads, excluding the first load and any load much larger than all later ones
combined. Small reloads thus leave other projects' files untouched, and the number of loads grows only
logarithmically with table size.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.operators.relational import lookup_join, create_empty_df, union_by_name
from plumbline.runtime import run_concurrently, get_target_parallelism
from plumbline.sources.folders import Folder

log = logging.getLogger(__name__)

BUCKETS_SETTING = "spark.plumbline.projectBuckets"
Projects = DataFrame | Collection[str]
# Named JSON values that a commit records along with its tables.
CommitMetadata = Mapping[str, object]
_MANIFEST = "manifest.json"
_METADATA_COLUMNS = (
    "refusal string, load_id string, row_state string, project_bucket int"
)
_MAX_COMMIT_ATTEMPTS = 50
_LOADS_PER_COMPACTION = 4
# Fixed cost of opening a load for reading, added to its data size.
_LOAD_OVERHEAD_BYTES = 1 << 16


class ConflictError(RuntimeError):
    """A concurrent job modified a table first. Nothing was committed, so the job is safe to retry."""


def get_project_bucket_count(spark: SparkSession) -> int:
    """Return the number of project buckets for a new load. Defaults to one per core."""
    return int(
        spark.conf.get(BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism))
    )


def project_bucket(project: Column, num_buckets: int) -> Column:
    """Compute a project's hash bucket."""
    return F.pmod(F.xxhash64(project), num_buckets).cast("int")


def write_by_project(rows: DataFrame, folder: str) -> None:
    """Write a new Parquet directory, partitioned by project hash bucket and sorted by project.

    Reading one project scans a single partition and skips to its rows, while bucketing keeps small
    projects from producing many small files. Rebalancing splits a large project across several writers.
    """
    _repartition_by_bucket(
        rows, get_project_bucket_count(rows.sparkSession)
    ).write.partitionBy("project_bucket").parquet(folder)


def build_projects_df(spark: SparkSession, projects: Projects) -> DataFrame:
    """Return the distinct ``projects`` as a DataFrame with a single ``project`` column."""
    if isinstance(projects, DataFrame):
        return projects.select("project").distinct()
    codes = F.lit(sorted(set(projects))).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(codes).alias("project"))


def filter_by_projects(rows: DataFrame, projects: Projects | None) -> DataFrame:
    """Filter ``rows`` to ``projects``, or return all rows if ``projects`` is None."""
    if isinstance(projects, DataFrame):
        return lookup_join(rows, projects.select("project"), ["project"], "left_semi")
    return rows if projects is None else rows.filter(F.col("project").isin(*projects))


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Load:
    """A pending write to one table. Create it with ``whole``, ``appended`` or ``replacing``.

    If ``rows`` has a ``refusal`` column, rows where it is non-null are quarantined in a separate partition.
    """

    rows: DataFrame
    keeps_earlier: bool
    replaced: DataFrame | None = None
    order: Sequence[str] = ()
    widen: Callable[[DataFrame], DataFrame] = _identity

    @classmethod
    def whole(
        cls,
        rows: DataFrame,
        sort_cols: Sequence[str] = (),
        transform: Callable[[DataFrame], DataFrame] = _identity,
    ) -> Load:
        """Create a load that overwrites the table with ``rows``, sorted by ``sort_cols`` within each project.

        ``transform`` runs after repartitioning, so the data it adds is not shuffled.
        Sorting happens after the transform.
        """
        return cls(rows, keeps_earlier=False, order=sort_cols, widen=transform)

    @classmethod
    def appended(cls, rows: DataFrame) -> Load:
        """Create a load that appends ``rows`` to the table."""
        return cls(rows, keeps_earlier=True)

    @classmethod
    def replacing(cls, keys_df: DataFrame, rows: DataFrame) -> Load:
        """Create a load that replaces all existing rows matching ``keys_df`` with ``rows``.

        ``keys_df`` must include a ``project`` column. A key with no new rows has its existing rows deleted.
        """
        return cls(rows, keeps_earlier=True, replaced=keys_df)


class TableStore:
    """The tables under one root directory. Each has a ``project`` column and one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/manifests")
        self._pinned: dict | None = None

    def pinned(self) -> Self:
        """Return a snapshot of the store for read-modify-write jobs.

        Later commits are not visible in the snapshot, and its own commit fails if they changed the same tables.
        """
        snapshot = copy.copy(self)
        snapshot._pinned = self._manifest()
        return snapshot

    def tables(self) -> list[str]:
        """Return the names of the stored tables."""
        return list(self._manifest()["tables"])

    def was_loaded(self, name: str) -> bool:
        """Return whether the table has ever been loaded, even with zero rows."""
        return bool(self._manifest()["tables"].get(name, {}).get("loads"))

    def mark(self, key: str) -> object:
        """Return the latest commit metadata value for ``key``, or None if it was never set."""
        return self._manifest()["marks"].get(key)

    def read(self, name: str, projects: Projects | None = None) -> DataFrame:
        """Read a table's current snapshot, optionally filtered to ``projects``. Later commits do not affect it."""
        table = self._table(name)
        stored_df = self._stored(name, table)
        if projects is not None and table["loads"]:
            stored_df = _prune_to_projects(
                stored_df, projects, {load["buckets"] for load in table["loads"]}
            )
        return _filter_live_rows(stored_df, table)

    def refused(self, name: str) -> DataFrame:
        """Return the rows rejected by the table's current loads, with the reason in ``refusal``."""
        rejected_df = self._stored(name, self._table(name)).filter(
            "row_state = 'refused'"
        )
        return rejected_df.drop("load_id", "row_state", "project_bucket")

    def unused_loads(self) -> list[str]:
        """List unreferenced load directories, either superseded or not yet committed. Cleanup is up to the caller."""
        folder = Folder(self.spark, self.root)
        tables = self._manifest()["tables"]
        referenced_paths = {
            self._load_folder(name, load)
            for name, table in tables.items()
            for load in table["loads"]
        }
        existing_paths = (
            f"{self.root}/{name}/{entry}"
            for name in tables
            for entry in folder.names(name)
        )
        return [path for path in existing_paths if path not in referenced_paths]

    def declare(self, schemas: Mapping[str, StructType]) -> list[str]:
        """Create any missing tables as empty tables and return their names."""
        manifest = self._manifest()
        missing = [name for name in schemas if name not in manifest["tables"]]
        if missing:
            self._advance(
                manifest, {name: self._new_table(schemas[name]) for name in missing}, {}
            )
        return missing

    def replace(
        self, table_dfs: Mapping[str, DataFrame], metadata: CommitMetadata | None = None
    ) -> None:
        """Overwrite the given tables in a single atomic commit."""
        self.commit({name: Load.whole(df) for name, df in table_dfs.items()}, metadata)

    def commit(
        self, loads: Mapping[str, Load], metadata: CommitMetadata | None = None
    ) -> None:
        """Write ``loads`` concurrently, then commit them atomically.

        ``metadata`` is recorded in the same commit, so a job can later check what it has completed.
        """
        manifest = self._manifest()
        entries = {name: self._new_load(manifest) for name in loads}
        tables = {
            name: self._table_after(
                name, manifest["tables"].get(name), load, entries[name]
            )
            for name, load in loads.items()
        }
        run_concurrently(
            self.spark,
            (partial(self._write, name, loads[name], entries[name]) for name in loads),
        )
        manifest = self._advance(manifest, tables, metadata or {})
        for name, table in tables.items():
            if (
                num_loads := _count_compactable_loads(table["loads"])
            ) >= _LOADS_PER_COMPACTION:
                # The commit has already succeeded. On conflict, the concurrent writer handles compaction.
                with suppress(ConflictError):
                    self._fold(manifest, name, num_loads)

    def compact(self, name: str) -> None:
        """Compact all of a table's loads into one, dropping superseded rows and keeping rejected rows."""
        snapshot = self.pinned()
        if loads := snapshot._table(name)["loads"]:
            self._fold(snapshot._manifest(), name, len(loads))

    def _fold(self, manifest: dict, name: str, num_loads: int) -> None:
        """Compact the last ``num_loads`` loads into one, keeping earlier loads and tombstones that apply to them."""
        table = manifest["tables"][name]
        entry = self._new_load(manifest)
        earlier_loads = table["loads"][:-num_loads]
        stored_df = self._stored(name, {**table, "loads": table["loads"][-num_loads:]})
        live_df = _filter_live_rows(stored_df, table)
        rejected_df = stored_df.filter("row_state = 'refused'").select(
            *live_df.columns, "refusal"
        )
        load = Load.appended(union_by_name([live_df, rejected_df]))
        if earlier_loads and table["key"]:
            keys_df = (
                stored_df.filter("row_state = 'replaced'")
                .select(*table["key"])
                .distinct()
            )
            load = Load.replacing(keys_df, load.rows)
        self._write(name, load, entry)
        self._advance(manifest, {name: {**table, "loads": [*earlier_loads, entry]}}, {})

    def _write(self, name: str, load: Load, entry: dict) -> None:
        df = load.rows
        if "refusal" not in df.columns:
            df = df.selectExpr("*", "string(NULL) AS refusal")
        df = df.selectExpr(
            "*", "if(refusal IS NULL, 'accepted', 'refused') AS row_state"
        )
        if load.replaced is not None:
            df = union_by_name(
                [df, load.replaced.selectExpr("*", "'replaced' AS row_state")]
            )
        folder = Folder(self.spark, self._load_folder(name, entry))
        partitioned_df = _repartition_by_bucket(
            df, entry["buckets"], ["row_state"], load.order, load.widen
        )
        partitioned_df.write.partitionBy("row_state", "project_bucket").parquet(
            folder.path
        )
        entry["bytes"] = folder.size()
        if folder.has("row_state=refused"):
            log.warning(
                "table %s refused rows; see %s/row_state=refused", name, folder.path
            )

    def _stored(self, name: str, table: dict) -> DataFrame:
        schema = StructType(
            [
                *StructType.fromJson(table["schema"]),
                *StructType.fromDDL(_METADATA_COLUMNS),
            ]
        )
        if not table["loads"]:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(
            *(self._load_folder(name, load) for load in table["loads"])
        )

    def _load_folder(self, name: str, load: dict) -> str:
        return f"{self.root}/{name}/load_id={load['id']}"

    def _new_load(self, manifest: dict) -> dict:
        load_id = f"{manifest['version'] + 1:08d}-{uuid.uuid4().hex[:12]}"
        return {"id": load_id, "buckets": get_project_bucket_count(self.spark)}

    def _table(self, name: str) -> dict:
        tables = self._manifest()["tables"]
        if name not in tables:
            raise LookupError(f"there is no table {name} in {self.root}")
        return tables[name]

    def _new_table(self, schema: StructType) -> dict:
        return {"schema": schema.toNullable().jsonValue(), "key": [], "loads": []}

    def _table_after(
        self, name: str, table: dict | None, load: Load, entry: dict
    ) -> dict:
        schema = load.widen(load.rows).drop("refusal").schema
        if table is None or not load.keeps_earlier:
            table = self._new_table(schema)
        expected_schema = StructType.fromJson(table["schema"]).simpleString()
        if schema.simpleString() != expected_schema:
            raise ValueError(f"table {name} takes rows of {expected_schema}")
        key_cols = table["key"] if load.replaced is None else load.replaced.columns
        if table["key"] not in ([], key_cols):
            raise ValueError(
                f"rows of table {name} are replaced by {table['key']}, not by {key_cols}"
            )
        return {**table, "key": key_cols, "loads": [*table["loads"], entry]}

    def _manifest(self) -> dict:
        return self._pinned or self._latest_manifest()

    def _latest_manifest(self) -> dict:
        """Read the latest manifest. Versions are contiguous, so a binary search avoids listing the directory."""

        def is_missing(version: int) -> bool:
            return not self._manifests.has(f"{version:08d}/{_MANIFEST}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not version:
            return {"version": 0, "tables": {}, "marks": {}}
        return json.loads(self._manifests.read_text(f"{version:08d}/{_MANIFEST}"))

    def _advance(
        self, base_manifest: dict, tables: Mapping[str, dict], metadata: CommitMetadata
    ) -> dict:
        """Publish the next manifest. Raise ``ConflictError`` if a concurrent commit changed any of ``tables``."""
        for _ in range(_MAX_COMMIT_ATTEMPTS):
            latest = self._latest_manifest()
            conflicts = [
                name
                for name in tables
                if latest["tables"].get(name) != base_manifest["tables"].get(name)
            ]
            if conflicts:
                raise ConflictError(
                    f"another job changed {', '.join(conflicts)} meanwhile; run again"
                )
            manifest = {
                "version": latest["version"] + 1,
                "tables": {**latest["tables"], **tables},
                "marks": {**latest["marks"], **metadata},
            }
            if self._manifests.publish_text(
                f"{manifest['version']:08d}", _MANIFEST, json.dumps(manifest)
            ):
                return manifest
        raise RuntimeError(f"could not publish a manifest in {self.root}")


def _repartition_by_bucket(
    rows: DataFrame,
    num_buckets: int,
    partition_cols: Sequence[str] = (),
    sort_cols: Sequence[str] = (),
    transform: Callable[[DataFrame], DataFrame] = _identity,
) -> DataFrame:
    bucketed_df = rows.withColumn(
        "project_bucket", project_bucket(F.col("project"), num_buckets)
    )
    if sort_cols:
        # Shuffle size excludes the data that ``transform`` adds, so set the partition count explicitly.
        range_cols = [
            "project_bucket",
            "project",
            *(name for name in sort_cols if name in rows.columns),
        ]
        df = transform(
            bucketed_df.repartitionByRange(
                get_target_parallelism(rows.sparkSession), *range_cols
            )
        )
        # Prevent constant folding: Spark drops constant sort keys, and the writer then substitutes its own sort.
        df = df.withColumns(
            {
                name: F.expr(f"if(project_bucket < 0, '', {name})")
                for name in partition_cols
            }
        )
    else:
        df = transform(bucketed_df.hint("rebalance", "project_bucket"))
    return df.sortWithinPartitions(
        *partition_cols, "project_bucket", "project", *sort_cols
    )


def _count_compactable_loads(loads: Sequence[dict]) -> int:
    """Count the trailing loads that are each at most twice the size of all later loads combined.

    The table's first load is always excluded.
    """
    costs = [
        load.get("bytes", 0) + _LOAD_OVERHEAD_BYTES for load in reversed(loads[1:])
    ]
    oversized_indices = (
        i for i in range(1, len(costs)) if costs[i] > 2 * sum(costs[:i])
    )
    return next(oversized_indices, len(costs))


def _filter_live_rows(stored_df: DataFrame, table: dict) -> DataFrame:
    df = stored_df.filter("row_state = 'accepted'")
    if table["key"] and len(table["loads"]) > 1:
        tombstones_by_key = stored_df.filter("row_state = 'replaced'").groupBy(
            *table["key"]
        )
        latest_tombstones_df = tombstones_by_key.agg(
            F.max("load_id").alias("replaced_by")
        )
        df = lookup_join(df, latest_tombstones_df, table["key"], "left")
        df = df.filter("replaced_by IS NULL OR replaced_by <= load_id")
    return df.select(*StructType.fromJson(table["schema"]).names)


def _prune_to_projects(
    stored_df: DataFrame, projects: Projects, bucket_counts: Collection[int]
) -> DataFrame:
    """Filter to ``projects``, also filtering on their buckets to enable partition pruning."""
    if isinstance(projects, DataFrame):
        buckets = F.array(
            *(project_bucket(F.col("project"), count) for count in bucket_counts)
        )
        keys_df = (
            projects.select("project")
            .distinct()
            .withColumn("project_bucket", F.explode(buckets))
        )
        # Dynamic partition pruning requires a filter on the other side of the join, so add an always-true one.
        return stored_df.join(
            keys_df.filter("project_bucket >= 0"),
            ["project_bucket", "project"],
            "left_semi",
        )
    target_buckets = [
        project_bucket(F.lit(project), count)
        for project in projects
        for count in bucket_counts
    ]
    return stored_df.filter(
        F.col("project_bucket").isin(target_buckets) & F.col("project").isin(*projects)
    )
