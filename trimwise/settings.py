"""Run settings shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ModelPreset:
    """Size of the model searches.

    ``full`` is the search the program was designed with. ``quick`` keeps the outage forests, the folds and the
    grids' shape, but divides the tree counts, draws and rounds of the long searches, so a whole run fits in minutes on a laptop.
    """

    name: str = "full"
    tree_divisor: int = 1
    search_draws: int = 10
    cv_folds: int = 3
    reliability_trees: int = 1500
    boosted_cv_folds: int = 5
    elastic_net_folds: int = 10
    boosted_round_divisor: int = 1
    parallelism: int = 4


FULL = ModelPreset()
QUICK = ModelPreset(
    name="quick",
    tree_divisor=50,
    search_draws=2,
    boosted_round_divisor=16,
)


@dataclass(frozen=True)
class Settings:
    """Constants of the program with their standard values, plus the run parameters."""

    as_of_year: int = 2017
    seed: int = 42
    # carry-over: a year moves to the next when the next starts fewer than this many days later
    carryover_gap_days: int = 14
    # outage counts since the last scheduled trim are only trusted after this year
    outage_floor_year: int = 2007
    # reliability curves use outages from this year on
    first_outage_year: int = 2014
    holdout_year: int = 2016
    default_cycle_length: int = 4
    weather_years_back: int = 4
    # peer pools grow until they hold this many timesheet rows
    pool_min_rows: int = 200
    pool_first_size: int = 5
    pool_step: int = 10
    comparables_k: int = 100
    # how much farther than the exact ones the neighbours of an approximate search may lie
    approximate_error: float = 0.05
    similar_k: int = 100
    nearest_examples_k: int = 5
    horizon_months: int = 72
    test_fraction: float = 0.2
    model: ModelPreset = field(default=FULL)

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT = Settings()
