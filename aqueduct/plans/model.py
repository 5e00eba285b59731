"""The utility's data model as lazily built DataFrames over the four raw tables.

:class:`WaterModel` names each cleaned input and shared intermediate once
(valid buildings, links, both ledgers, block assignment, area summaries) so
that every job composes the same logical plan pieces.  Nothing is computed
until an action runs; Spark reuses identical exchanges within one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aqueduct.operators import billing, demand, ledger, links, population, survey
from aqueduct.params import DEFAULTS, Assumptions
from aqueduct.sources import tables


class WaterModel:
    """Cleaned inputs and derived tables for one folder of raw tables and one set of assumptions."""

    def __init__(self, spark: SparkSession, survey_raw: DataFrame, links_raw: DataFrame,
                 volume_raw: DataFrame, value_raw: DataFrame, a: Assumptions = DEFAULTS):
        self.spark = spark
        self.survey_raw = survey_raw
        self.links_raw = links_raw
        self.volume_raw = volume_raw
        self.value_raw = value_raw
        self.a = a
        self._summaries: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, a: Assumptions = DEFAULTS) -> WaterModel:
        return cls(spark, tables.read_survey(spark, folder), tables.read_links(spark, folder),
                   tables.read_bills(spark, folder, "volume"), tables.read_bills(spark, folder, "value"), a)

    @classmethod
    def from_clean(cls, spark: SparkSession, valid: DataFrame, links: DataFrame, volume: DataFrame,
                   value: DataFrame, a: Assumptions = DEFAULTS) -> WaterModel:
        """A model over already cleaned tables (as the ingest jobs write them); raw tables are unavailable."""
        m = cls(spark, None, None, None, None, a)
        m.__dict__.update(valid=valid, links=links, volume=volume, value=value)
        return m

    def raw_bills(self, measure: str) -> DataFrame:
        return {"volume": self.volume_raw, "value": self.value_raw}[measure]

    @cached_property
    def valid(self) -> DataFrame:
        return survey.valid_buildings(self.survey_raw)

    @cached_property
    def links(self) -> DataFrame:
        return links.clean_links(self.links_raw)

    @cached_property
    def volume(self) -> DataFrame:
        """Volume ledger: ``subscription_id, period, volume, row_id, source_file``."""
        return ledger.as_measure(ledger.build_ledger(self.volume_raw), "volume")

    @cached_property
    def value(self) -> DataFrame:
        """Value ledger: ``subscription_id, period, value, row_id, source_file``."""
        return ledger.as_measure(ledger.build_ledger(self.value_raw), "value")

    def ledger(self, measure: str) -> DataFrame:
        return self.volume if measure == "volume" else self.value

    @cached_property
    def assignment(self) -> DataFrame:
        return billing.block_assignment(self.valid)

    def summary(self, level: str) -> DataFrame:
        if level not in self._summaries:
            self._summaries[level] = population.user_summary(self.valid, level, self.a)
        return self._summaries[level]

    def use_summary(self, level: str, summary: DataFrame) -> None:
        """Build later steps on a summary that was already computed (for example, written and read back)."""
        self._summaries[level] = summary

    def demand(self, level: str) -> DataFrame:
        return demand.area_demand(self.summary(level), level, self.a)

    def volume_billing(self, level: str) -> DataFrame:
        return billing.volume_billing(self.summary(level), level, self.volume, self.links, self.assignment, self.a)

    def losses(self, level: str) -> DataFrame:
        return billing.commercial_losses(self.summary(level), level, self.value, self.links, self.assignment, self.a)

    def total_losses(self, level: str) -> DataFrame:
        return billing.total_losses(self.losses(level), level)
