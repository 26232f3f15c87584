"""Helpers for Spark sessions, shared scratch storage and concurrent jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from plumbline.sources.folders import Folder

T = TypeVar("T")

BLOCK_ROWS_SETTING = "spark.plumbline.blockRows"
DEFAULT_BLOCK_ROWS = 32_768
CONCURRENT_JOBS = 8
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording each expression's Python call site doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A dashboard generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own classes, so codegen can skip class lookups on the driver.
    "spark.sql.artifact.isolation.enabled": "false",
}

_intermediates: ContextVar[list[Folder] | None] = ContextVar(
    "intermediates", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``spark-submit`` may supply the master."""
    builder = SparkSession.builder.appName("plumbline")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(_SHUFFLE_PARTITIONS):
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


def block_rows(spark: SparkSession) -> int:
    """Return the maximum number of a project's rows that a task processes at once in order-dependent steps."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder, which is
    removed when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="plumbline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/plumbline/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to an intermediate Parquet table in the shared directory and read it back.

    This survives executor loss, truncates lineage and gives the optimizer accurate size statistics.
    Statistics matter for a small aggregate of a large table: Spark overestimates its size and would
    shuffle the other side of a join before finding that it could have broadcast the aggregate.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    tracked_dirs = _intermediates.get()
    if tracked_dirs is not None:
        tracked_dirs.append(Folder(spark, path))
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


@contextmanager
def drops_intermediates() -> Iterator[None]:
    """On exit, delete only the intermediate tables that ``materialize`` created within this context.

    Use as a decorator on jobs that write their results before returning. Outside such a job,
    intermediate tables are retained, like checkpoints, because a lazy DataFrame may still read them.
    """
    tracked_dirs: list[Folder] = []
    token = _intermediates.set(tracked_dirs)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in tracked_dirs:
            folder.remove()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that keeps all cores busy, for work that is expensive relative to its input size."""
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
