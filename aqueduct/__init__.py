"""Demand, billing and loss analytics for a water utility, as Spark DataFrame jobs.

From a building survey, a sheet linking subscriptions to blocks and monthly
billed volume and value per subscription, the jobs clean and validate the
inputs, estimate population and user types per service area, model
seasonal demand, compare it with what was billed and aggregate building
locations for maps.
"""

from aqueduct.params import DEFAULTS, Assumptions

__all__ = ["DEFAULTS", "Assumptions"]
