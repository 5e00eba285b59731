"""Building survey: classify connection statuses, quarantine the unrecognised, and profile quality.

The survey is the base of every population and demand figure.  A building
whose status is unrecognised is left out everywhere (it is quarantined for
the survey team); a blank status is kept as No Data, which counts towards
population but not towards user shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.functions.status import NO_DATA, UNEXPECTED, user_type

VALID_COLUMNS = ("row_id", "x", "y", "zone", "block_id", "dma", "status", "user_type")

LEVELS = ("zone", "dma")


def classify_buildings(survey: DataFrame) -> DataFrame:
    """Every survey row with its ``user_type``; ``block_number`` becomes ``block_id`` unchanged."""
    return survey.select(
        "row_id", "x", "y", "zone", F.col("block_number").alias("block_id"), "dma", "status",
        user_type(F.col("status")).alias("user_type"),
    )


def valid_buildings(survey: DataFrame) -> DataFrame:
    """Buildings with a recognised or blank status; repeated buildings stay separate rows."""
    return classify_buildings(survey).where(F.col("user_type") != UNEXPECTED)


def quarantined_buildings(survey: DataFrame) -> DataFrame:
    """Rows left out because their status is unrecognised, with the raw status."""
    return (classify_buildings(survey).where(F.col("user_type") == UNEXPECTED)
            .select("row_id", "status"))


def unexpected_statuses(survey: DataFrame) -> DataFrame:
    """Each distinct unrecognised status text, how many rows carry it and the first such row.

    Texts that differ only in case or spacing are separate rows, so the survey
    team sees exactly what was typed.
    """
    return (quarantined_buildings(survey)
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row_id")))


def surveyed_buildings(valid: DataFrame) -> DataFrame:
    """Valid buildings whose status was actually recorded (not No Data)."""
    return valid.where(F.col("user_type") != NO_DATA)


def list_areas(valid: DataFrame) -> DataFrame:
    """Zones and dmas that hold a surveyed building, ranked by first appearance in the survey.

    One small aggregate per level; the rank runs over the distinct areas, never over
    building rows, so the window sees one row per area.
    """
    from pyspark.sql import Window

    surveyed = surveyed_buildings(valid)
    per_level = [
        surveyed.where(F.col(level).isNotNull())
        .groupBy(F.col(level).alias("area"))
        .agg(F.min("row_id").alias("first_row_id"))
        .withColumn("level", F.lit(level))
        for level in LEVELS
    ]
    areas = per_level[0].unionByName(per_level[1])
    by_level = Window.partitionBy("level")
    return areas.select(
        "level", "area", "first_row_id",
        F.row_number().over(by_level.orderBy("first_row_id", "area")).cast("long").alias("position"),
        F.count(F.lit(1)).over(by_level).alias("areas"),
    )


def survey_quality_by_zone(survey: DataFrame) -> DataFrame:
    """Per-zone counts of survey problems, with rows of unknown zone as one more row.

    Identical buildings are found by grouping on every column but ``row_id``
    (nulls group together); each group contributes all its rows to the
    counts and all but its first row to ``repeated``.  Both steps aggregate
    partially before shuffling, so a zone holding most of the survey is cheap.
    """
    classified = classify_buildings(survey)
    ut = F.col("user_type")
    groups = (classified
              .groupBy("x", "y", "zone", "block_id", "dma", "status", "user_type")
              .agg(F.count(F.lit(1)).alias("n")))
    n = F.col("n")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    return groups.groupBy("zone").agg(
        F.sum(n).cast("long").alias("rows"),
        rows_where(ut == UNEXPECTED).alias("unexpected"),
        rows_where(ut == NO_DATA).alias("no_data"),
        rows_where(F.col("x").isNull() | F.col("y").isNull()).alias("missing_xy"),
        rows_where((F.col("x") == 0) & (F.col("y") == 0)).alias("zero_xy"),
        rows_where(F.col("block_id").isNull()).alias("missing_block"),
        rows_where(F.col("block_id") == 0).alias("placeholder_block"),
        F.sum(n - 1).cast("long").alias("repeated"),
    )
