"""Errors raised when a load must stop before it writes anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LoadCheckError(RuntimeError):
    """A data-quality check found rows that make the load unsafe to publish."""

    def __init__(self, check: str, sample: list | None = None):
        self.check = check
        self.sample = sample or []
        detail = f": {self.sample}" if self.sample else ""
        super().__init__(f"check '{check}' failed{detail}")


def fail_if_any(faults: DataFrame, check: str) -> None:
    """Raise ``LoadCheckError`` if ``faults`` has a row.

    One aggregate job: a passing check must read every row anyway, so counting in
    parallel beats a limit that rescans growing slices. Only the count and one sample
    row reach the driver.
    """
    row = faults.agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*faults.columns)).alias("sample")).first()
    if row["n"]:
        raise LoadCheckError(check, [f"{row['n']} rows", tuple(row["sample"])])
