"""Exceptions that callers are expected to handle."""

from __future__ import annotations

from collections.abc import Mapping


class GradelakeError(Exception):
    """Base class for gradelake exceptions."""


class InvalidSourceError(GradelakeError):
    """The input does not match the schema or format that a job requires."""


class ConstraintViolationError(GradelakeError):
    """Rows violate a warehouse constraint. The warehouse is left unchanged."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        super().__init__(
            "; ".join(f"{rule}: {count} rows" for rule, count in violations.items())
        )

    @classmethod
    def raise_if_any(cls, counts: Mapping[str, int | None]) -> None:
        """Raise an error listing the rules with a nonzero violation count, if there are any."""
        if violations := {rule: count for rule, count in counts.items() if count}:
            raise cls(violations)


class InvalidBatchIdError(ConstraintViolationError):
    """The batch id is not a valid UUID. Raised before the load reads any rows."""

    def __init__(self, batch_id: str):
        super().__init__({})
        self.args = (f"The batch id {batch_id!r} is no UUID",)


class DuplicateMembersError(GradelakeError):
    """A migration was aborted because natural keys are not unique.

    Both attributes are keyed by dimension name: ``key_counts`` holds the number of duplicated keys,
    and ``examples`` holds the first few of those keys with their member counts.
    """

    def __init__(
        self,
        key_counts: Mapping[str, int],
        examples: Mapping[str, Mapping[tuple[str, ...], int]],
    ):
        self.key_counts = dict(key_counts)
        self.examples = dict(examples)
        messages = (
            f"{name} has {count} keys with several members, such as {examples[name]}"
            for name, count in key_counts.items()
        )
        super().__init__(f"{'; '.join(messages)}. Merge them and migrate again")


class WriteConflictError(GradelakeError):
    """Every write attempt conflicted with a concurrent write to the same tables."""
