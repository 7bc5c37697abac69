"""Experimental design: which columns hold control and treated replicates.

Replicates are paired by position: ``treated[i]`` pairs with ``control[i]``.
A study may use fewer replicates than the table has columns; its unused
columns are simply empty and the statistics skip them.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Design:
    control: tuple[str, ...] = ("s1", "s2", "s3")
    treated: tuple[str, ...] = ("r1", "r2", "r3")
    control_cohort: str = "SEN"
    treated_cohort: str = "RES"

    def __post_init__(self):
        if len(self.control) != len(self.treated) or not self.control:
            raise ValueError("control and treated need the same, non-zero number of columns")

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return list(zip(self.control, self.treated))

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.control, *self.treated)

    def samples(self) -> list[tuple[str, str, str, int]]:
        """(column, sample label, cohort, replicate number) for every sample column."""
        out = []
        for i, c in enumerate(self.control, start=1):
            out.append((c, f"{self.control_cohort}{i}", self.control_cohort, i))
        for i, c in enumerate(self.treated, start=1):
            out.append((c, f"{self.treated_cohort}{i}", self.treated_cohort, i))
        return out


DEFAULT_DESIGN = Design()

# Default significance thresholds: raw p below 0.1 and |log2 fold change| at
# least 0.585 (about log2 of 1.5).
P_THRESHOLD = 0.1
FC_THRESHOLD = 0.585
