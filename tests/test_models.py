"""Tests for the ML models: training examples, held-out accuracy and persistence."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plumbline.operators import learning
from plumbline.operators.schedule import parse_tasks
from plumbline.plans.training import score_with_stored_model, train_model
from plumbline.queries import TEST_START_DATE, models, models_sql
from plumbline.queries.history import load_current_snapshots
from plumbline.sources.inputs import read_input
from tests.results import assert_matches_sql, assert_rows_equal, collect_rows
from tests.tables import to_dataframe, lines


def test_late_issue_risk_meets_held_out_auc_threshold(spark, large_data, tmp_path):
    examples_df = learning.late_issue_examples(
        load_current_snapshots(spark, large_data), TEST_START_DATE
    )
    result = train_model(learning.LATE_ISSUE_RISK, examples_df, str(tmp_path))
    test_pdf = result.scored.where("split = 'test'").toArrow().to_pandas()
    n_late = test_pdf.missed.sum()
    n_on_time = (~test_pdf.missed).sum()
    auc = (test_pdf.risk.rank()[test_pdf.missed].sum() - n_late * (n_late + 1) / 2) / (
        n_late * n_on_time
    )

    assert len(test_pdf) >= 1_000 and auc >= 0.7 and result.converged
    assert result.quality == {
        "test_rows": len(test_pdf),
        "area_under_roc": pytest.approx(auc, abs=1e-3),
    }
    assert json.loads(Path(result.folder, "quality.json").read_text()) == result.quality
    rescored_df = score_with_stored_model(
        learning.LATE_ISSUE_RISK, examples_df, result.folder
    )
    assert_rows_equal(rescored_df, collect_rows(result.scored))


def test_stage_duration_forecast_beats_median_baseline(spark, large_data):
    scored_pdf = models.stage_duration_forecast(spark, large_data).toArrow().to_pandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    train_median = scored_pdf[scored_pdf.split == "train"].actual_days.median()
    mae = (test_pdf.predicted_days - test_pdf.actual_days).abs().mean()
    assert (
        len(test_pdf) >= 1_000
        and mae <= 0.95 * (train_median - test_pdf.actual_days).abs().mean()
    )


def test_discipline_classifier_is_accurate_and_case_insensitive(
    spark, small_data, tmp_path
):
    register_df = read_input(spark, small_data, "doc_register")
    examples_df = learning.build_discipline_examples(register_df)
    result = train_model(learning.DISCIPLINE_FROM_TITLE, examples_df, str(tmp_path))
    test_pdf = result.scored.where("split = 'test'").toArrow().to_pandas()
    assert (
        len(test_pdf) >= 200
        and (test_pdf.predicted == test_pdf.discipline).mean() >= 0.8
    )

    uppercase_df = learning.build_discipline_examples(
        register_df.withColumn("title", F.upper("title"))
    )
    rescored_df = score_with_stored_model(
        learning.DISCIPLINE_FROM_TITLE, uppercase_df, result.folder
    )
    assert_rows_equal(rescored_df, collect_rows(result.scored))


@pytest.mark.parametrize(
    ("query", "sql", "is_valid"),
    [
        (
            models.late_issue_risk,
            models_sql.LATE_ISSUE_EXAMPLES,
            "risk BETWEEN 0 AND 1",
        ),
        (
            models.stage_duration_forecast,
            models_sql.DURATION_EXAMPLES,
            "predicted_days BETWEEN 0 AND 1e6",
        ),
        (
            models.discipline_from_title,
            models_sql.DISCIPLINE_EXAMPLES,
            "predicted IS NOT NULL",
        ),
    ],
    ids=["risk", "duration", "discipline"],
)
def test_all_edge_case_rows_are_labelled_and_scored(
    spark, awkward_data, query, sql, is_valid
):
    scored_df = query(spark, awkward_data)
    assert_matches_sql(
        scored_df.where(is_valid).drop(scored_df.columns[-1]), sql, awkward_data
    )


@pytest.mark.parametrize(
    "examples", [learning.late_issue_examples, learning.duration_examples]
)
def test_features_have_no_target_leakage(spark, tiny_data, examples):
    snapshots_df = read_input(spark, tiny_data, "schedule_tasks")
    outcome_columns = (
        "status",
        "pct_text",
        "start_text",
        "finish_text",
        "actual_finish_text",
    )
    masked_df = snapshots_df.withColumns(dict.fromkeys(outcome_columns, F.lit("")))
    features_df, masked_features_df = (
        examples(parse_tasks(df), TEST_START_DATE).select("doc_name", "tokens")
        for df in (snapshots_df, masked_df)
    )
    assert_rows_equal(features_df, collect_rows(masked_features_df))


@pytest.mark.parametrize(
    ("planned", "risk", "days"), [("01/07/26", 0.5, 0.0), ("04/01/26", 0.0, 3.0)]
)
def test_handles_empty_or_single_row_training_set(spark, tmp_path, planned, risk, days):
    rows = lines(
        "doc_name task pct_text start_text finish_text r0_finish_text",
        ("doc", "Emissão inicial", "1", "01/01/26", planned, planned),
        snapshot_date=date(2026, 6, 10),
    )
    tasks_df = parse_tasks(to_dataframe(spark, "schedule_tasks", rows))
    for learner, build_examples, expected in (
        (learning.LATE_ISSUE_RISK, learning.late_issue_examples, risk),
        (learning.STAGE_DURATION, learning.duration_examples, days),
    ):
        scored_df = train_model(
            learner, build_examples(tasks_df, TEST_START_DATE), str(tmp_path)
        ).scored
        assert_rows_equal(scored_df.select(learner.output), [(expected,)])
