"""Rules for identifying at-risk students from actual scores and model predictions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradelake.schema import SCORES

# Minimum passing score for an exam.
PASS_MARK = 50


@dataclass(frozen=True)
class RiskRule:
    """A student is at risk when any of ``scores`` is strictly below ``pass_mark``."""

    name: str
    scores: tuple[str, ...]
    pass_mark: float = PASS_MARK

    @property
    def definition(self) -> str:
        return " OR ".join(f"{score} < {self.pass_mark}" for score in self.scores)


MATH_OR_READING = RiskRule("math_reading", ("math_score", "reading_score"))
WITH_WRITING = RiskRule("with_writing", SCORES)
RULES = {rule.name: rule for rule in (MATH_OR_READING, WITH_WRITING)}


def is_failing(*scores: str, pass_mark: float = PASS_MARK) -> Column:
    """Check whether any score is below ``pass_mark``. Never null; supports Parquet pushdown."""
    return F.expr(
        " OR ".join(f"({name} IS NOT NULL AND {name} < {pass_mark})" for name in scores)
    )


def is_at_risk(rule: RiskRule = MATH_OR_READING) -> Column:
    """Check whether the actual scores match the rule. Null scores do not count as failing."""
    return is_failing(*rule.scores, pass_mark=rule.pass_mark)


def is_flagged(flag_col: str = "predicted_risk") -> Column:
    """Check whether the model predicted risk. Null or invalid flags evaluate to false."""
    return F.expr(f"{flag_col} <=> 1")
