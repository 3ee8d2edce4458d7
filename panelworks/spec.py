"""Job parameters: grid years, analysis windows, index formulas and labels.

The defaults are the published methodology of the indicator panel: a
2015-2025 grid, a 2015-2024 analysis window, 2019-2024 averages for the
classification and 2024 as the snapshot year.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class GridSpec:
    """Inclusive range of grid years every area and indicator is expected to cover."""

    first_year: int = 2015
    last_year: int = 2025

    @property
    def years(self) -> int:
        return self.last_year - self.first_year + 1


@dataclass(frozen=True)
class PanelWindows:
    """Year windows used by the audit, index and classification jobs."""

    analysis_first: int = 2015
    analysis_last: int = 2024
    average_first: int = 2019
    average_last: int = 2024
    snapshot_year: int = 2024


# The eight formula variables, in the order the wide table lists them.
VARIABLES = (
    "ind_emp",
    "agr_emp",
    "srv_emp",
    "unemp",
    "youth_unemp",
    "net_user",
    "mobile_sub",
    "broadband",
)

# Index columns in the order the index table lists them.
INDEX_COLUMNS = (
    "evi_main",
    "evi_robust_010",
    "evi_robust_020",
    "dri",
    "risk_gap",
    "risk_gap_robust_010",
    "risk_gap_robust_020",
)


@dataclass(frozen=True)
class Blend:
    """A robustness variant: ``name = base_weight * evi_main + extra_weight * extra_n``."""

    name: str
    gap_name: str
    base_weight: float
    extra_weight: float
    tolerance: int
    rank_change: str


@dataclass(frozen=True)
class IndexSpec:
    """Weights and labels of the vulnerability (EVI) and readiness (DRI) indices."""

    # Employment vulnerability: weighted sum of scaled labour variables, in written order.
    evi_weights: tuple[tuple[str, float], ...] = (
        ("ind_emp", 0.30),
        ("agr_emp", 0.20),
        ("unemp", 0.25),
        ("youth_unemp", 0.25),
    )
    # Digital readiness: plain mean of the scaled digital variables.
    dri_members: tuple[str, ...] = ("net_user", "mobile_sub", "broadband")
    # Variable blended into the robustness variants of the vulnerability index.
    blend_extra: str = "srv_emp"
    blends: tuple[Blend, ...] = (
        Blend("evi_robust_010", "risk_gap_robust_010", 0.90, 0.10, 1, "rank_change_010"),
        Blend("evi_robust_020", "risk_gap_robust_020", 0.80, 0.20, 2, "rank_change_020"),
    )
    # Which index each variable feeds, for the scaling metadata table.
    index_use: tuple[tuple[str, str], ...] = (
        ("ind_emp", "evi_main"),
        ("agr_emp", "evi_main"),
        ("srv_emp", "evi_robust"),
        ("unemp", "evi_main"),
        ("youth_unemp", "evi_main"),
        ("net_user", "dri"),
        ("mobile_sub", "dri"),
        ("broadband", "dri"),
    )
    benchmark_role: str = "Benchmark"
    sample_role: str = "Sample"


@dataclass(frozen=True)
class KMeansSpec:
    """Seed sweep of the k-means classification."""

    k: int = 3
    max_iter: int = 50
    seeds: tuple[int, ...] = field(
        default=(1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 20, 30, 40, 42, 50, 60, 70, 80, 90, 100)
    )


DEFAULT_GRID = GridSpec()
DEFAULT_WINDOWS = PanelWindows()
DEFAULT_INDEX = IndexSpec()
DEFAULT_KMEANS = KMeansSpec()
