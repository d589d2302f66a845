"""Business rules for production planning."""

from __future__ import annotations

from dataclasses import dataclass

HORIZON_MINUTES = 600
ORDER_CAP = 30

# Tardiness cost multiplier for rush orders relative to all other orders.
RUSH_WEIGHT = 3
ORDER_WEIGHT = f"IF(priority = 'rush', {RUSH_WEIGHT}, 1)"

# Setup time between jobs by machine type. These values are heuristics: no feed records
# which order ran on which machine, so they cannot be estimated from the data.
CHANGEOVER_MINUTES = {"CNC": 15, "Press": 20, "Assembly": 10, "Paint": 25, "Weld": 15}
DEFAULT_CHANGEOVER_MINUTES = 15


@dataclass(frozen=True)
class PlanLimits:
    """The planning horizon and the maximum orders to schedule per site, most urgent first."""

    horizon_minutes: int = HORIZON_MINUTES
    order_cap: int = ORDER_CAP

    def __post_init__(self) -> None:
        if self.horizon_minutes < 1 or self.order_cap < 1:
            raise ValueError(f"horizon and order cap must be positive: {self}")


DEFAULT_LIMITS = PlanLimits()
