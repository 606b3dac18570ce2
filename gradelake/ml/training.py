"""Train the at-risk model and evaluate it on a held-out test set."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.concurrency import run_concurrently
from gradelake.functions.risk import MATH_OR_READING, RiskRule
from gradelake.ml import metrics
from gradelake.ml.forest import ForestSettings, fit_forest
from gradelake.ml.labels import profile_counts, with_label
from gradelake.ml.model import RiskModel
from gradelake.ml.roc import roc_auc
from gradelake.ml.split import with_split
from gradelake.ml.store import ModelStore
from gradelake.operators.cleaning import require_data_columns
from gradelake.schema import CATEGORIES
from gradelake.sources.scratch import materialize
from gradelake.sources.stored_rows import StoredRows

logger = logging.getLogger(__name__)

RECORD_KEY = "record_id"


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its training and test data.

    ``rows`` is the history with label and ``split`` columns. ``profiles`` holds its materialized
    counts per split and profile.
    """

    model: RiskModel
    rule: RiskRule
    settings: ForestSettings
    rows: DataFrame
    profiles: DataFrame

    @property
    def held_out(self) -> DataFrame:
        """The profile counts for the test split."""
        return self.profiles.filter(F.col("split") == "test")


def train(
    history: DataFrame,
    rule: RiskRule = MATH_OR_READING,
    settings: ForestSettings = ForestSettings(),
) -> TrainingResult:
    """Label the uncleaned history, hold out 20% for testing, and fit the forest on the rest.

    If ``record_id`` is missing, as with CSV input, the history is first materialized and given IDs.
    """
    require_data_columns(history)
    if RECORD_KEY not in history.columns:
        history = StoredRows.write(history).numbered(RECORD_KEY)
    split_df = with_split(with_label(history, rule), RECORD_KEY, seed=settings.seed)
    profiles = materialize(profile_counts(split_df, "split"))
    model = fit_forest(profiles.filter(F.col("split") == "train"), settings)
    return TrainingResult(model, rule, settings, split_df, profiles)


def evaluate(result: TrainingResult) -> dict[str, Any]:
    """Build the training record: class balance, split sizes, settings and test metrics."""
    scored = materialize(result.model.score_profiles(result.held_out))
    counts = metrics.confusion_counts(scored)
    confusion, report_rows, auc_row, (at_risk, not_at_risk) = run_concurrently(
        scored.sparkSession,
        [
            counts.first,
            lambda: metrics.classification_report(counts).collect(),
            lambda: roc_auc(scored, "risk_probability").first(),
            result.profiles.agg(F.sum("positives"), F.sum("negatives")).first,
        ],
    )
    report = {row.class_name: row.asDict() for row in report_rows}
    test_rows = sum(confusion)
    return {
        "trained_at_utc": datetime.now(UTC).isoformat(),
        "library_version": scored.sparkSession.version,
        "training_rows": at_risk + not_at_risk - test_rows,
        "test_rows": test_rows,
        "at_risk_rows": at_risk,
        "not_at_risk_rows": not_at_risk,
        "label_rule": result.rule.name,
        "at_risk_label_definition": result.rule.definition,
        "features": list(CATEGORIES),
        "settings": asdict(result.settings),
        "confusion": confusion.asDict(),
        "classification_report": list(report.values()),
        "metrics": {
            "roc_auc": auc_row.roc_auc,
            "at_risk_precision": report["At risk"]["precision"],
            "at_risk_recall": report["At risk"]["recall"],
        },
    }


def train_and_save(
    history: DataFrame,
    store: ModelStore,
    rule: RiskRule = MATH_OR_READING,
    settings: ForestSettings = ForestSettings(),
) -> RiskModel:
    """Train and evaluate a model, log its metrics, and save it with its training record."""
    result = train(history, rule, settings)
    return store.save(result.model, lambda: _log_record(evaluate(result)))


def _log_record(record: dict[str, Any]) -> dict[str, Any]:
    logger.info(
        "Class balance: %(at_risk_rows)d at risk, %(not_at_risk_rows)d not", record
    )
    logger.info(
        "Held-out confusion counts: %(confusion)s; metrics: %(metrics)s", record
    )
    for row in record["classification_report"]:
        logger.info(
            "%(class_name)s: precision %(precision)s, recall %(recall)s, F1 %(f1)s", row
        )
    return record
