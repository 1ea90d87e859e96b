"""Indicator settings: reference year, age bands, contract labels and corrections."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from datetime import date

# Maximum valid age; higher values come from placeholders and two-digit birth years.
MAX_PLAUSIBLE_AGE = 110

CORRECTIONS = (
    "active_only",
    "disjoint_bands",
    "own_mean_age",
    "fold_labels",
    "distinct_plans",
)


@dataclass(frozen=True)
class AgeBands:
    """Inclusive bounds of the young, working-age and elderly bands.

    The default bands overlap: a 15-year-old is both young and of working age.
    """

    young_max: int = 15
    working_min: int = 15
    working_max: int = 59
    elderly_min: int = 60

    def __post_init__(self) -> None:
        if self.working_min > self.working_max:
            raise ValueError(
                f"the working-age band {self.working_min}..{self.working_max} is reversed"
            )

    def disjoint(self) -> AgeBands:
        """Return a copy with overlapping ages assigned only to the working-age band."""
        return replace(
            self,
            young_max=min(self.young_max, self.working_min - 1),
            elderly_min=max(self.elderly_min, self.working_max + 1),
        )


@dataclass(frozen=True)
class ContractLabels:
    """Registry labels of the three counted contract types, keyed by output column."""

    coletivo_empresarial: str = "COLETIVO EMPRESARIAL"
    individual_familiar: str = "INDIVIDUAL OU FAMILIAR"
    coletivo_adesao: str = "COLETIVO POR ADESÃO"

    def by_column(self) -> dict[str, str]:
        return asdict(self)


@dataclass(frozen=True)
class Rules:
    """Settings for computing indicators. The defaults produce the standard record.

    Attributes:
        year: reference year for ages (``year`` minus birth year); defaults to the current year.
        bands: bounds of the three age bands.
        labels: labels of the three contract types.
        active_only: exclude beneficiaries that have a cancellation reason.
        disjoint_bands: use non-overlapping age bands to avoid double counting.
        own_mean_age: report each operator's mean age instead of the registry-wide mean.
        fold_labels: match contract types ignoring case, accents and surrounding spaces.
        distinct_plans: count distinct plans instead of plan-hospital rows.
    """

    year: int = field(default_factory=lambda: date.today().year)
    bands: AgeBands = AgeBands()
    labels: ContractLabels = ContractLabels()
    active_only: bool = False
    disjoint_bands: bool = False
    own_mean_age: bool = False
    fold_labels: bool = False
    distinct_plans: bool = False

    @property
    def applied_bands(self) -> AgeBands:
        return self.bands.disjoint() if self.disjoint_bands else self.bands

    def corrected(self, *corrections: str) -> Rules:
        """Return a copy with the given corrections enabled, or all of them if none are given."""
        return replace(self, **dict.fromkeys(corrections or CORRECTIONS, True))
