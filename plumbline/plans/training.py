"""Model training, persistence and batch scoring."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from plumbline.operators.learning import ModelSpec, has_converged
from plumbline.runtime import materialize
from plumbline.sources.folders import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Training:
    """Output of a training run: the model folder, test set metrics, all scored rows and convergence status."""

    folder: str
    quality: dict[str, float | None]
    scored: DataFrame
    converged: bool


def train_model(
    model_spec: ModelSpec, examples: DataFrame, output_folder: str
) -> Training:
    """Fit a model on the training set, evaluate it on the test set, and save the model and its metrics.

    Each run writes the next available revision of ``<output_folder>/model``. It contains the fitted
    ``stages`` (omitted if there was no usable training data), ``quality.json`` and ``fit.json``, which
    records whether the fit converged.
    """
    spark = examples.sparkSession
    examples = materialize(examples)
    model = model_spec.fit(examples)
    scored = model_spec.score(model, examples)
    converged = has_converged(model)
    if not converged:
        log.warning(
            "the model for %s ran out of iterations before it converged",
            model_spec.output,
        )

    def write_artifacts(staging_path: str) -> dict:
        metrics = model_spec.quality(scored).first().asDict()
        Folder(spark, staging_path).write_text("quality.json", json.dumps(metrics))
        fit_metadata = {"converged": converged, "hash_buckets": model_spec.hash_buckets}
        Folder(spark, staging_path).write_text("fit.json", json.dumps(fit_metadata))
        if model is not None:
            model.save(f"{staging_path}/stages")
        return metrics

    folder, metrics = Folder(spark, output_folder).publish_revision(
        "model", write_artifacts
    )
    log.info(
        "stored the model for %s in %s; on the test rows: %s",
        model_spec.output,
        folder,
        metrics,
    )
    return Training(folder, metrics, scored, converged)


def score_with_stored_model(
    model_spec: ModelSpec, examples: DataFrame, model_folder: str
) -> DataFrame:
    """Score ``examples`` with the model that ``train_model`` saved in ``model_folder``."""
    folder = Folder(examples.sparkSession, model_folder)
    if not folder.has("quality.json"):
        raise FileNotFoundError(f"there is no model in {model_folder}")
    model = (
        PipelineModel.load(f"{folder.path}/stages") if folder.has("stages") else None
    )
    return model_spec.score(model, examples)
