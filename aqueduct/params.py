"""Planning assumptions of the demand model, with their defaults and allowed ranges."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

# Share of a year's consumption that falls in each month, January first.  They sum to 0.99.
MONTHLY_FACTORS = (0.07, 0.07, 0.07, 0.08, 0.09, 0.09, 0.10, 0.10, 0.10, 0.08, 0.07, 0.07)
# Days in each month, January first; February always has 28.
MONTH_DAYS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


@dataclass(frozen=True)
class Assumptions:
    """Inputs of the population and demand model.

    floors: average floors per building; people: people per family (one family
    per floor); litres: litres per person per day; variation: 0 gives a flat
    year, 1 the seasonal factors as they are, 2 amplifies them; price: money
    per billed cubic metre.
    """

    floors: float = 1.63
    people: float = 5.65
    litres: float = 150.0
    variation: float = 1.0
    price: float = 2.0
    factors: tuple[float, ...] = field(default=MONTHLY_FACTORS)
    days: tuple[int, ...] = field(default=MONTH_DAYS)

    def __post_init__(self) -> None:
        if self.floors < 0:
            raise ValueError(f"floors must be >= 0, got {self.floors}")
        if self.people < 1:
            raise ValueError(f"people must be >= 1, got {self.people}")
        if not 50 <= self.litres <= 300:
            raise ValueError(f"litres must lie in [50, 300], got {self.litres}")
        if not 0 <= self.variation <= 2:
            raise ValueError(f"variation must lie in [0, 2], got {self.variation}")
        if self.price < 0:
            raise ValueError(f"price must be >= 0, got {self.price}")
        if len(self.factors) != 12 or len(self.days) != 12:
            raise ValueError("factors and days need one entry per month")

    @property
    def mean_factor(self) -> float:
        """Mean monthly factor, summed exactly so that it does not depend on order."""
        return math.fsum(self.factors) / 12

    def replace(self, **changes) -> Assumptions:
        from dataclasses import replace

        return replace(self, **changes)


DEFAULTS = Assumptions()
