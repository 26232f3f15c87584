"""ML queries: each one trains, saves and evaluates a model, then scores all of its examples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import learning
from plumbline.plans.training import train_model
from plumbline.queries import TEST_START_DATE
from plumbline.queries.history import load_current_snapshots
from plumbline.runtime import new_scratch_path
from plumbline.sources.inputs import read_input


def late_issue_risk(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict the probability that each document misses its planned issue date."""
    examples_df = learning.late_issue_examples(
        load_current_snapshots(spark, data_dir), test_from
    )
    return _train_and_score(learning.LATE_ISSUE_RISK, examples_df)


def stage_duration_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict the duration of each document stage in days."""
    examples_df = learning.duration_examples(
        load_current_snapshots(spark, data_dir), test_from
    )
    return _train_and_score(learning.STAGE_DURATION, examples_df)


def discipline_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's discipline from its title and type, to cover unknown discipline codes."""
    examples_df = learning.build_discipline_examples(
        read_input(spark, data_dir, "doc_register")
    )
    return _train_and_score(learning.DISCIPLINE_FROM_TITLE, examples_df)


def _train_and_score(
    model_spec: learning.ModelSpec, examples_df: DataFrame
) -> DataFrame:
    return train_model(
        model_spec, examples_df, new_scratch_path(examples_df.sparkSession, "models")
    ).scored
