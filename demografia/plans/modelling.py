"""Jobs that fit, evaluate, persist and apply the dashboard's models.

Training jobs fit a model and save it with its preprocessing, under a folder
for the export's version and the model's settings. Evaluation and scoring jobs
load that model, or fit it first when the export has changed. The nightly
refresh keeps its models elsewhere, as it fits them on the updated episodes.
The death model uses the household sizes of the dashboard's initial selection
(first axis year, half 1) unless told otherwise.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from demografia.models import boosted, death, evaluation, features, moves
from demografia.operators.households import household_sizes
from demografia.plans.inputs import cleaned, selected_period, typed
from demografia.plans.publishing import latest_published, publish
from demografia.session import dataset_folder, path_version, stored
from demografia.sources.tables import read_person_forms, table_path


def _model_path(spark: SparkSession, source_dir: str, name: str, *settings: object) -> str:
    """Folder of a model fitted on the export as it is now, with its settings."""
    export = path_version(spark, table_path(source_dir, "residency_episodes"))
    key = hashlib.sha1(repr((export, settings)).encode("utf-8")).hexdigest()[:12]
    return dataset_folder(spark, source_dir, "models", name, key)


def _boosted_rows(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    clean = cleaned(spark, source_dir)
    return boosted.age_model_rows(clean) if kind == "age" else boosted.birth_model_rows(clean)


def train_boosted(spark: SparkSession, source_dir: str, kind: str):
    """Fit and save the age or birth model; returns (model, assembled rows)."""
    path = _model_path(spark, source_dir, kind)
    fitted, data = boosted.fit_boosted(kind, _boosted_rows(spark, source_dir, kind))
    publish(spark, path, lambda folder: boosted.save(fitted, spark, folder))
    return fitted, data


def boosted_model(spark: SparkSession, source_dir: str, kind: str) -> boosted.BoostedModel:
    """The saved age or birth model of the present export, fitted if missing."""
    folder = latest_published(spark, _model_path(spark, source_dir, kind))
    return boosted.load(spark, folder) if folder else train_boosted(spark, source_dir, kind)[0]


def _evaluated_boosted(spark: SparkSession, source_dir: str, kind: str):
    """The model and its assembled rows. A model fitted only now brings its rows
    along, so that the episodes are cleaned once."""
    folder = latest_published(spark, _model_path(spark, source_dir, kind))
    if folder is None:
        return train_boosted(spark, source_dir, kind)
    fitted = boosted.load(spark, folder)
    rows = features.with_episode_split(_boosted_rows(spark, source_dir, kind))
    return fitted, fitted.prep.vectors(rows, ["episode_id", "label", "is_test"])


def _death_rows(spark: SparkSession, source_dir: str, year: int | None, half: int) -> DataFrame:
    y = selected_period(spark, source_dir)[0] if year is None else year
    clean = cleaned(spark, source_dir, death.EPISODE_COLUMNS)
    return death.death_model_rows(clean, household_sizes(clean, y, half))


def _death_path(spark: SparkSession, source_dir: str, year: int | None, half: int) -> str:
    y = selected_period(spark, source_dir)[0] if year is None else year
    return _model_path(spark, source_dir, "death", y, half)


def train_death(spark: SparkSession, source_dir: str, year: int | None = None, half: int = 1):
    """Fit and save the death model; returns (model, filled rows)."""
    path = _death_path(spark, source_dir, year, half)
    model, data, fitted = death.fit_death_model(_death_rows(spark, source_dir, year, half))
    publish(spark, path, lambda folder: death.save(model, fitted, spark, folder))
    return model, data


def death_model(spark: SparkSession, source_dir: str) -> death.DeathModel:
    """The saved death model of the present export, fitted if missing."""
    folder = latest_published(spark, _death_path(spark, source_dir, None, 1))
    return death.load(spark, folder) if folder else train_death(spark, source_dir)[0]


def _death_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts of the death model on the held-out episodes. A model fitted
    only now brings its rows along, so that the episodes are cleaned once."""
    folder = latest_published(spark, _death_path(spark, source_dir, None, 1))
    if folder is None:
        model, data = train_death(spark, source_dir)
    else:
        model = death.load(spark, folder)
        rows = features.with_episode_split(_death_rows(spark, source_dir, None, 1))
        data = model.prep.filled(rows, ["episode_id", "death_event", "is_test"])
    return evaluation.confusion_counts(death.test_predictions(model, data))


# --- Registered jobs ------------------------------------------------------


def episode_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reproducible 80/20 assignment of cleaned episodes."""
    return features.episode_split(typed(spark, source_dir))


def imputation_statistics_job(
    spark: SparkSession, source_dir: str, year: int | None = None, half: int = 1
) -> DataFrame:
    """Fill values learnt by each model's preprocessing."""
    clean = stored(cleaned(spark, source_dir))
    y = selected_period(spark, source_dir)[0] if year is None else year
    death_rows = death.death_model_rows(clean, household_sizes(clean, y, half))
    fitted = {
        "age": boosted.fit_statistics(boosted.age_model_rows(clean)),
        "birth": boosted.fit_statistics(boosted.birth_model_rows(clean)),
        "death": death.fit_statistics(death_rows),
    }
    return features.statistics_frame(spark, fitted)


def age_model_train_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and persist the age model; report held-out MAE."""
    fitted, data = train_boosted(spark, source_dir, "age")
    return boosted.training_summary(spark, fitted, data)


def birth_model_train_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and persist the birth model; report held-out accuracy."""
    fitted, data = train_boosted(spark, source_dir, "birth")
    return boosted.training_summary(spark, fitted, data)


def birth_model_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion cells of the birth model with per-class metrics."""
    fitted, data = _evaluated_boosted(spark, source_dir, "birth")
    return evaluation.confusion_report(evaluation.confusion_counts(boosted.test_predictions(fitted, data)))


def age_model_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted age of every submitted form."""
    fitted = boosted_model(spark, source_dir, "age")
    return boosted.score_forms(fitted, read_person_forms(spark, source_dir))


def birth_model_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth probability of every submitted form."""
    fitted = boosted_model(spark, source_dir, "birth")
    return boosted.score_forms(fitted, read_person_forms(spark, source_dir))


def death_feature_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The death model's prepared features in long form."""
    rows = stored(_death_rows(spark, source_dir, None, 1))
    return death.feature_matrix(death.fit_statistics(rows), rows)


def death_model_coefficients_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and persist the death model; report its coefficients."""
    model, _ = train_death(spark, source_dir)
    return death.coefficients_frame(spark, model)


def death_model_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classification report of the death model on held-out episodes."""
    return evaluation.classification_report(_death_counts(spark, source_dir))


def death_confusion_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual versus predicted death on held-out episodes."""
    return evaluation.confusion_matrix(_death_counts(spark, source_dir))


def death_model_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Death probability, prediction and outcome of every submitted form."""
    model = death_model(spark, source_dir)
    return death.score_forms(model, read_person_forms(spark, source_dir))


def move_out_risk_job(
    spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2022, 12, 31)
) -> DataFrame:
    """Who of the residents on a day will move out within a year.

    The model and how well it separates movers from stayers are saved; see
    ``move_out_separation``."""
    episodes = stored(
        typed(spark, source_dir).select(
            "episode_id", "perm_id", "sex", "dob", "start_date", "start_type", "end_date", "end_type"
        )
    )
    model = moves.fit_move_out(episodes, as_of)
    scored = moves.score_residents(model, episodes, as_of)

    def save(folder: str) -> None:
        model.save(f"{folder}/model")
        moves.separation(scored).write.parquet(f"{folder}/separation")

    publish(spark, _model_path(spark, source_dir, "move_out", as_of), save)
    return scored


def move_out_separation(
    spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2022, 12, 31)
) -> DataFrame:
    """Movers, stayers and AUC of the latest ``move_out_risk_job`` for that day."""
    folder = latest_published(spark, _model_path(spark, source_dir, "move_out", as_of))
    if folder is None:
        raise ValueError(f"no move-out model for {as_of}: run move_out_risk_job first")
    return spark.read.parquet(f"{folder}/separation")
