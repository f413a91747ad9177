"""Exceptions raised when a job rejects its input."""

from collections.abc import Mapping


class FunnelyardError(Exception):
    """Base class for all funnelyard exceptions."""


class KeyValidationError(FunnelyardError):
    """The source tables failed at least one key check, so nothing was published."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        failed_checks = ", ".join(
            f"{check} ({count} rows)" for check, count in violations.items() if count
        )
        super().__init__(f"key checks failed: {failed_checks}")


class DuplicateKeyError(FunnelyardError):
    """A lookup table has duplicate join keys, so joining it would fan out rows."""
