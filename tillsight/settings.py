"""Settings for the KPI summary and segmentation jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from tillsight.sources.schemas import FEATURES, NUMBER_FIELDS

# Non-merchandise item IDs: the loyalty card scan and the bottle refund.
NON_GOODS_ITEMS = (29084, 6417)


@dataclass(frozen=True)
class KpiSettings:
    """Sales filters and the reference time for recency and period KPIs.

    Both dates are inclusive. ``run_time`` is independent of them, which makes runs reproducible.
    ``ignore_case`` compares strings as a case-insensitive database does.
    """

    start_date: date = date(2024, 1, 1)
    end_date: date = date(2025, 3, 31)
    run_time: datetime = datetime(2025, 4, 1, 12)
    excluded_items: tuple[int, ...] = NON_GOODS_ITEMS
    ignore_case: bool = False

    def __post_init__(self) -> None:
        if self.end_date < self.start_date:
            raise ValueError(
                f"end_date {self.end_date} is before start_date {self.start_date}"
            )

    @property
    def rules(self) -> tuple:
        """The settings that filter sales lines, excluding ``end_date``."""
        return self.start_date, sorted(self.excluded_items), self.ignore_case

    @property
    def selection(self) -> tuple:
        """All settings that filter sales lines. ``run_time`` does not affect filtering."""
        return *self.rules, self.end_date


@dataclass(frozen=True)
class SegmentSettings:
    """Features, hyperparameters and convergence criteria for k-means.

    The elbow curve covers k from 1 to ``max_k``. Fitting starts from the best of ``restarts``
    initializations and converges when the sum of squared centroid shifts is at most ``tolerance``.

    Scoring-only jobs use the model that an earlier job saved in ``model_dir``. Without one, they
    use the start_centres table, with feature scaling based on the exported customers.
    """

    features: tuple[str, ...] = FEATURES
    k: int = 5
    seed: int = 42
    max_k: int = 10
    restarts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    model_dir: str | None = None

    def __post_init__(self) -> None:
        invalid_features = [name for name in self.features if name not in NUMBER_FIELDS]
        if invalid_features:
            raise ValueError(
                f"features must be numeric KPI columns, not {invalid_features}"
            )
        if not self.features or len(set(self.features)) < len(self.features):
            raise ValueError(
                "features must name at least one column, and each only once"
            )
        if min(self.k, self.max_k, self.restarts, self.max_iterations) < 1:
            raise ValueError("k, max_k, restarts and max_iterations must be at least 1")

    @property
    def elbow_ks(self) -> range:
        """The values of k evaluated for the elbow curve."""
        return range(1, self.max_k + 1)
