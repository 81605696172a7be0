"""Result and error types for data quality checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


class ChecksFailedError(RuntimeError):
    """At least one check failed."""


@dataclass(frozen=True)
class CheckReport:
    """A report with one row per check, plus the names of checks with failures or warnings."""

    report: DataFrame
    failures: tuple[str, ...]
    warnings: tuple[str, ...] = ()

    @property
    def passed(self) -> bool:
        """Whether no check failed."""
        return not self.failures

    def raise_on_failure(self) -> None:
        """Raise :class:`ChecksFailedError` if any check failed."""
        if self.failures:
            raise ChecksFailedError(f"failed: {', '.join(self.failures)}")
