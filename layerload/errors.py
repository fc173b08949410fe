"""Exceptions that callers are expected to handle."""

from __future__ import annotations

from collections.abc import Mapping


class LayerloadError(Exception):
    """Base class for this package's exceptions."""


class ConstraintError(LayerloadError):
    """Raised when rows violate a table's constraints. No rows are written.

    ``violations`` maps each violated constraint, such as ``"first_name: too_long"``, to its violation count.
    """

    def __init__(self, subject: str, violations: Mapping[str, int]):
        self.subject = subject
        self.violations = dict(violations)
        details = ", ".join(
            f"{rule} ({count})" for rule, count in self.violations.items()
        )
        super().__init__(f"{subject} was refused: {details}")


class UnknownTableError(LayerloadError):
    """Raised when the requested table or extract does not exist."""


class ConcurrentWriteError(LayerloadError):
    """Raised when another writer committed first, leaving this writer's snapshot stale."""


class DateParseError(LayerloadError):
    """Raised when a booking job in strict mode finds a date string that matches none of its formats."""
