"""Model training and batch inference jobs.

Training fits on the data available at a cutoff and predicts on the rest, so the reported metrics
are measured on held-out rows. It publishes `<model>/model`, `<model>/predictions` and
`<model>/quality`. Inference uses the saved model and overwrites only the predictions.
"""

from __future__ import annotations

from datetime import datetime
from types import ModuleType

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import is_filled
from hireloom.models import candidate_score, job_category, job_demand
from hireloom.settings import DateRange, Settings
from hireloom.sources.scratch import materialize
from hireloom.sources.warehouse import Snapshot, Transaction

# Each module provides `train`, `predict`, `quality` and either `build_examples` or `examples`.
MODELS: dict[str, ModuleType] = {
    "candidate_score": candidate_score,
    "job_demand": job_demand,
    "job_category": job_category,
}


def train_candidate_score(tx: Transaction, cutoff: datetime) -> DataFrame:
    """Train on decided applications created before the cutoff, and score all later applications."""
    examples = candidate_score.build_examples(tx.read("applicants"), tx.read("jobs"))
    is_train = F.col("creation") < cutoff
    return _train(tx, "candidate_score", examples, is_train, ~is_train)


def train_job_demand(
    tx: Transaction, settings: Settings, cutoff: datetime
) -> DataFrame:
    """Train on jobs whose first week ended before the cutoff; predict demand for jobs opened since."""
    examples = job_demand.examples(
        tx.read("jobs"), tx.read("applicants"), settings.as_of
    )
    is_train = F.col("creation") < cutoff - job_demand.FIRST_WEEK
    return _train(tx, "job_demand", examples, is_train, F.col("creation") >= cutoff)


def train_job_category(tx: Transaction, cutoff: datetime) -> DataFrame:
    """Train on the designations of jobs opened before the cutoff, and classify all other jobs."""
    is_train = (F.col("creation") < cutoff) & is_filled("designation")
    return _train(
        tx, "job_category", job_category.examples(tx.read("jobs")), is_train, ~is_train
    )


def score_applicants(tx: Transaction, created: DateRange) -> DataFrame:
    """Score the applicants created in a date range with the saved model."""
    applicants = tx.read("applicants").filter(created.holds("creation"))
    return _predict(
        tx,
        "candidate_score",
        candidate_score.build_examples(applicants, tx.read("jobs")),
    )


def predict_demand(
    tx: Transaction, settings: Settings, created: DateRange
) -> DataFrame:
    """Predict first-week demand for the jobs opened in a date range with the saved model."""
    jobs = tx.read("jobs").filter(created.holds("creation"))
    examples = job_demand.examples(jobs, tx.read("applicants"), settings.as_of)
    return _predict(tx, "job_demand", examples)


def classify_jobs(tx: Transaction, created: DateRange) -> DataFrame:
    """Predict the category of the jobs opened in a date range with the saved model."""
    jobs = tx.read("jobs").filter(created.holds("creation"))
    return _predict(tx, "job_category", job_category.examples(jobs))


def load_model(snapshot: Snapshot, model_name: str) -> PipelineModel | DataFrame | None:
    """Load a saved model table or pipeline; return None if it had no usable training data."""
    if not snapshot.has(f"{model_name}/model"):
        raise LookupError(f"The model {model_name} hasn't been trained yet")
    if not snapshot.holds_files(f"{model_name}/model"):
        return snapshot.read(f"{model_name}/model")
    model_paths = snapshot.paths(f"{model_name}/model")
    return PipelineModel.load(model_paths[0]) if model_paths else None


def _train(
    tx: Transaction,
    model_name: str,
    examples: DataFrame,
    is_train: Column,
    is_test: Column,
) -> DataFrame:
    model_module = MODELS[model_name]
    examples = materialize(examples)
    model = model_module.train(examples.filter(is_train))
    if isinstance(model, DataFrame):
        tx.replace(f"{model_name}/model", model)
    elif model is None:
        tx.attach(f"{model_name}/model", [])
    else:
        model_path = tx.new_folder(f"{model_name}/model")
        model.save(model_path)
        tx.attach(f"{model_name}/model", [model_path])
    # Use the saved model: a freshly fitted one serializes its training summary into every task.
    predictions = _predict(tx, model_name, examples.filter(is_test))
    tx.replace(f"{model_name}/quality", model_module.quality(predictions))
    return predictions


def _predict(tx: Transaction, model_name: str, examples: DataFrame) -> DataFrame:
    predictions = MODELS[model_name].predict(load_model(tx, model_name), examples)
    return tx.replace(f"{model_name}/predictions", predictions).result()
