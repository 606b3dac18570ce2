"""Exam record column groups and star schema table definitions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

DEMOGRAPHIC_COLUMNS = ("gender", "race_ethnicity", "parental_education")
INTERVENTION_COLUMNS = ("lunch_type", "test_preparation_course")
CATEGORIES = DEMOGRAPHIC_COLUMNS + INTERVENTION_COLUMNS
SUBJECTS = ("math", "reading", "writing")
SCORES = tuple(f"{subject}_score" for subject in SUBJECTS)
DATA_COLUMNS = CATEGORIES + SCORES
MEASURES = (*SCORES, "predicted_risk")
LINEAGE_COLUMNS = ("batch_id", "load_date", "source_file", "model_version")

RECORD_SCHEMA = ", ".join(
    [f"{name} string" for name in CATEGORIES] + [f"{name} double" for name in SCORES]
)
SCORED_SCHEMA = f"{RECORD_SCHEMA}, predicted_risk int"


@dataclass(frozen=True)
class Field:
    """A warehouse column and the constraints on its values."""

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table whose first field is its surrogate primary key.

    ``natural_key`` lists the columns that identify a dimension member. ``references`` lists the
    tables whose primary key appears here, under the same name, as a nullable foreign key.
    """

    name: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()
    references: tuple[Table, ...] = ()

    @property
    def primary_key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def narrowed_to(self, columns: Collection[str]) -> Table:
        """Return a copy with only the given columns, representing an older schema version."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in columns)
        )


DEMOGRAPHICS = Table(
    "dim_demographics",
    (
        Field("demographic_id", "bigint", required=True),
        Field("gender", "string", required=True, max_length=50),
        Field("race_ethnicity", "string", required=True, max_length=50),
        Field("parental_education", "string", required=True, max_length=100),
    ),
    natural_key=DEMOGRAPHIC_COLUMNS,
)

INTERVENTIONS = Table(
    "dim_interventions",
    (
        Field("intervention_id", "bigint", required=True),
        Field("lunch_type", "string", required=True, max_length=50),
        Field("test_preparation_course", "string", required=True, max_length=50),
    ),
    natural_key=INTERVENTION_COLUMNS,
)

DIMENSIONS = (DEMOGRAPHICS, INTERVENTIONS)

FACTS = Table(
    "fact_scores",
    (
        Field("student_id", "bigint", required=True),
        Field("demographic_id", "bigint"),
        Field("intervention_id", "bigint"),
        Field("math_score", "int"),
        Field("reading_score", "int"),
        Field("writing_score", "int"),
        Field("predicted_risk", "int"),
        Field("batch_id", "string", required=True),
        Field("load_date", "timestamp_ntz", required=True),
        Field("source_file", "string", max_length=255),
        Field("model_version", "string", max_length=64),
    ),
    references=DIMENSIONS,
)

AT_RISK_LOG = Table(
    "at_risk_log",
    (
        Field("log_id", "bigint", required=True),
        Field("log_date", "timestamp_ntz"),
        Field("student_id", "bigint"),
        Field("math_score", "int"),
        Field("reading_score", "int"),
        Field("intervention_needed", "string", max_length=50),
    ),
)

GOLD_TABLES = (*DIMENSIONS, FACTS, AT_RISK_LOG)

MAX_LENGTH = {
    field.name: field.max_length
    for table in GOLD_TABLES
    for field in table.fields
    if field.max_length is not None
}
