"""Models trained on portfolio history to predict late issues, stage durations and disciplines.

Each model has three parts: examples, a ``ModelSpec`` and an evaluation function. The examples have
a ``split`` ('train', 'test' or 'score'), a label and ``tokens``, the input features. The ``ModelSpec``
defines how to fit, apply and evaluate the model. Feature hashing bounds the model size regardless of
the number of projects and people, and unseen tokens need no special handling.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.config import DISCIPLINE_CODES
from plumbline.functions.text import (
    normalize_text,
    null_to_empty,
    resource_list,
    split_part,
)
from plumbline.operators.milestones import MILESTONE_KEY, milestones
from plumbline.operators.packages import CODE_SEGMENT_INDEX, parse_document_discipline

# A regression stops when the relative change in loss falls below TOLERANCE, or after MAX_ITERATIONS.
TOLERANCE = 1e-4
MAX_ITERATIONS = 100
# L2 regularization strength, expressed as the row count at which a token's coefficient is shrunk by half.
PRIOR_ROWS = 16
# Planned durations longer than this many days are bucketed on a log scale.
EXACT_DAYS = 30


@dataclass(frozen=True)
class ModelSpec:
    """Defines how a model is fitted on the training split, applied, and evaluated on the test split.

    ``fallback`` is the SQL expression for the ``output`` column when there is no training data.
    Tokens are hashed into ``hash_buckets`` features regardless of row count; increase it when the number
    of projects and people in a portfolio approaches that value.
    """

    output: str
    stages: Callable[[DataFrame, int], list]
    prediction: Callable[[], Column]
    fallback: str
    quality: Callable[[DataFrame], DataFrame]
    hash_buckets: int = 2**18

    def fit(self, examples: DataFrame) -> PipelineModel | None:
        """Fit a model on the training split only, or return None if that split is empty."""
        train = examples.filter("split = 'train'")
        row_count = train.count()
        if not row_count:
            return None
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=self.hash_buckets
        )
        return Pipeline(stages=[hashing_tf, *self.stages(train, row_count)]).fit(train)

    def score(self, model: PipelineModel | None, examples: DataFrame) -> DataFrame:
        """Return ``examples`` with the prediction column in place of the tokens and label."""
        passthrough_cols = [
            name for name in examples.columns if name not in ("tokens", "label")
        ]
        if model is None:
            return examples.selectExpr(
                *passthrough_cols, f"{self.fallback} AS {self.output}"
            )
        return model.transform(examples).select(
            *passthrough_cols, self.prediction().alias(self.output)
        )


def has_converged(model: PipelineModel | None) -> bool:
    """Return whether every iterative stage of a newly fitted model stopped before its iteration limit."""
    iterative_stages = [
        stage for stage in (model.stages if model else ()) if stage.hasParam("maxIter")
    ]
    return all(
        stage.summary.totalIterations < stage.getMaxIter() for stage in iterative_stages
    )


def late_issue_examples(current: DataFrame, test_from: date) -> DataFrame:
    """Build one example per planned issue in the typed ``current`` rows; ``missed`` is null until its date passes.

    The split is chronological to mirror production: issues planned before ``test_from`` train, the rest test.
    """
    issues = _described(current.filter("stage = 'issue'")).filter(
        "r0_finish IS NOT NULL"
    )
    missed = F.expr(
        "if(r0_finish < snapshot_date, (is_done AND finish_date <= r0_finish) IS NOT TRUE, NULL)"
    )
    return issues.select(
        "project",
        "doc_name",
        _assign_split(missed, "r0_finish", test_from),
        missed.alias("missed"),
        missed.cast("double").alias("label"),
        _build_plan_tokens().alias("tokens"),
    )


def duration_examples(current: DataFrame, test_from: date) -> DataFrame:
    """Build one example per milestone in the typed ``current`` rows; completed ones have ``actual_days``.

    The label is log-transformed so that effects are additive and very long stages have little influence.
    """
    actual_days = F.expr(
        "if(is_done AND start_date <= finish_date, datediff(finish_date, start_date), NULL)"
    )
    planned_days = F.datediff("r0_finish", "r0_start")
    duration_bucket = F.when(
        planned_days > EXACT_DAYS, EXACT_DAYS + F.floor(F.log2(planned_days))
    ).when(planned_days >= 0, planned_days)
    tokens = _build_plan_tokens(
        stage=F.col("stage"), planned=duration_bucket.cast("string")
    )
    return _described(current).select(
        *MILESTONE_KEY,
        _assign_split(actual_days, "finish_date", test_from),
        actual_days.alias("actual_days"),
        F.log1p(actual_days).alias("label"),
        tokens.alias("tokens"),
    )


def build_discipline_examples(
    register: DataFrame,
    discipline_codes: Mapping[str, str] = DISCIPLINE_CODES,
    test_every: int = 5,
) -> DataFrame:
    """Build one example per register row, using only the words in its title and type as features.

    Rows whose code maps to a discipline are held out for testing if ``row_no`` is a multiple of ``test_every``.
    """

    def tokenize(column: str) -> Column:
        text = F.lower(F.upper(null_to_empty(column)))
        words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0))
        return F.transform(words, lambda word: F.concat(F.lit(f"{column}="), word))

    split = F.expr(
        f"""CASE WHEN discipline IS NULL THEN 'score'
                 WHEN row_no % {test_every} = 0 THEN 'test' ELSE 'train' END AS split"""
    )
    return register.withColumn(
        "discipline", parse_document_discipline(discipline_codes)
    ).select(
        "project",
        "row_no",
        split,
        "discipline",
        F.concat(tokenize("title"), tokenize("doc_type")).alias("tokens"),
    )


def _described(current: DataFrame) -> DataFrame:
    plan_cols = ("discipline", "resource_names", "critical", "r0_start", "r0_finish")
    return milestones(current, *plan_cols, "is_done", "start_date", "finish_date")


def _build_plan_tokens(**extra_features: Column) -> Column:
    """Build tokens only from features known at planning time, to avoid target leakage."""
    features = {
        "project": F.col("project"),
        "discipline": normalize_text("discipline"),
        "type": split_part("doc_name", "-", 0),
        "code": split_part("doc_name", "-", CODE_SEGMENT_INDEX),
        "critical": F.col("critical"),
        **extra_features,
    }
    scalar_tokens = F.array(
        *(
            F.concat(F.lit(f"{name}="), null_to_empty(value))
            for name, value in features.items()
        )
    )
    resources = resource_list(null_to_empty("resource_names"))
    return F.concat(
        scalar_tokens,
        F.transform(resources, lambda name: F.concat(F.lit("resource="), name)),
    )


def _assign_split(label: Column, date_col: str, test_from: date) -> Column:
    labelled_split = F.when(F.col(date_col) < F.lit(test_from), "train").otherwise(
        "test"
    )
    return F.when(label.isNull(), "score").otherwise(labelled_split).alias("split")


def _build_risk_stages(train: DataFrame, rows: int) -> list:
    # A binary label carries about a quarter of the weight of a continuous one, so scale the penalty to match.
    reg_param = PRIOR_ROWS / 4 / rows
    return [
        LogisticRegression(
            family="binomial",
            regParam=reg_param,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
    ]


def _build_duration_stages(train: DataFrame, rows: int) -> list:
    reg_param = PRIOR_ROWS / rows
    return [
        LinearRegression(
            solver="l-bfgs",
            regParam=reg_param,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
    ]


def _build_discipline_stages(train: DataFrame, rows: int) -> list:
    indexer = StringIndexer(
        inputCol="discipline", outputCol="label", handleInvalid="keep"
    ).fit(train)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="name", labels=indexer.labels
    )
    return [indexer, NaiveBayes(smoothing=0.001), label_decoder]


def _evaluate_risk_model(scored: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve from a histogram of risk scores with at most 10,001 bins."""
    histogram = (
        scored.filter("split = 'test'")
        .groupBy(F.bround("risk", 4).alias("risk"))
        .agg(
            F.expr("double(count_if(missed)) AS late"),
            F.expr("count_if(NOT missed) AS on_time"),
        )
    )
    cumulative = histogram.withColumn(
        "up_to", F.sum("on_time").over(Window.orderBy("risk"))
    )
    return cumulative.selectExpr(
        "bigint(coalesce(sum(late + on_time), 0)) AS test_rows",
        "try_divide(sum(late * (up_to - on_time / 2)), sum(late) * sum(on_time)) AS area_under_roc",
    )


def _evaluate_duration_model(scored: DataFrame) -> DataFrame:
    return scored.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(abs(predicted_days - actual_days)) AS mean_absolute_error",
    )


def _evaluate_discipline_model(scored: DataFrame) -> DataFrame:
    return scored.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows", "avg(int(predicted <=> discipline)) AS accuracy"
    )


LATE_ISSUE_RISK = ModelSpec(
    "risk",
    _build_risk_stages,
    lambda: vector_to_array("probability")[1],
    "0.5D",
    _evaluate_risk_model,
)
STAGE_DURATION = ModelSpec(
    "predicted_days",
    _build_duration_stages,
    lambda: F.expr("greatest(expm1(prediction), 0)"),
    "0D",
    _evaluate_duration_model,
)
DISCIPLINE_FROM_TITLE = ModelSpec(
    "predicted",
    _build_discipline_stages,
    lambda: F.col("name"),
    "string(NULL)",
    _evaluate_discipline_model,
)
