"""A small utility, made up for the tests, whose results can be checked by hand.

Eleven buildings in three zones, eleven link rows and eleven sheet rows of
bills over three months.  It exercises every attribution rule: a repeated
subscription (first row wins), a blank amount, a subscription linked twice,
a block spanning two zones, a block with no valid building, a zone with no
demand, a building with no zone, a link with a blank block and a bill with
no link.
"""

from __future__ import annotations

import datetime as dt

from aqueduct.params import Assumptions

ASSUMPTIONS = Assumptions(floors=10, people=5, litres=150, variation=1, price=10)

BUILDINGS = [  # x, y, zone, block, dma, status
    (31.2000, 30.0000, 1, 10, 11, "water meter"),
    (31.2002, 30.0001, 1, 10, 11, " Meter "),
    (31.2010, 30.0004, 1, 11, 11, "illegal_connection"),
    (31.2012, 30.0006, 1, 11, 11, "non user"),
    (31.2020, 30.0010, 1, 12, 12, None),
    (31.2022, 30.0012, 2, 12, 12, "water metre"),
    (31.2030, 30.0020, 2, 20, 21, "illegal-connection"),
    (31.2032, 30.0022, 2, 20, 21, "WATER-METER"),
    (31.2034, 30.0024, 2, 21, 21, "demolished"),
    (31.2040, 30.0030, 3, 30, 31, "non_user"),
    (31.2050, 30.0040, None, 40, None, "meter"),
]

LINKS = [("100", "10"), ("101", "10"), ("102", "11"), ("103", "12"), ("104", "20"), ("104", "10"),
         ("105", "21"), ("106", "30"), ("107", "40"), ("108", None), ("109", "20")]

PERIOD_LABELS = ("2023-01-01", "2023-02-01", "2024-01-01", "Notes")
VOLUME_ROWS = [  # subscription, amounts per label
    ("100", ("100", "90", "110", None)),
    ("100", ("999", "999", "999", "duplicate")),
    ("101", ("50.5", None, "60", "blank amount")),
    ("102", ("80", "70", "75", None)),
    ("103", ("20", "25", "30", "block spans zones 1 and 2")),
    ("104", ("400", "800", "450", "second link is ignored")),
    ("105", ("7", "7", "7", "block has no valid building")),
    ("106", ("5", "5", "5", "zone has no demand")),
    ("107", ("9", "9", "9", "building has no zone")),
    ("108", ("3", "3", "3", "link has no block")),
    ("999", ("1", "1", "1", "no link")),
]


def _times_nine(text: str | None, label: str) -> str | None:
    if text is None or label == "Notes":
        return text
    return repr(float(text) * 9)


def write_tables(spark, folder: str) -> None:
    """Write the four raw tables of the example as Parquet under ``folder``."""
    spark.createDataFrame([(i, *b) for i, b in enumerate(BUILDINGS)],
                          "row_id long, x double, y double, zone long, block_number long, dma long, status string") \
        .write.parquet(f"{folder}/building_survey.parquet")
    spark.createDataFrame([(i, *link) for i, link in enumerate(LINKS)],
                          "row_id long, subscription_number string, block_number string") \
        .write.parquet(f"{folder}/subscription_blocks.parquet")
    loaded = dt.datetime(2024, 2, 10, 8, 0, 0)
    for measure, scale in (("volume", False), ("value", True)):
        cells = [(i, f"{measure}.csv", sub, label, _times_nine(amount, label) if scale else amount, loaded)
                 for i, (sub, amounts) in enumerate(VOLUME_ROWS) for label, amount in zip(PERIOD_LABELS, amounts)]
        spark.createDataFrame(cells, "row_id long, source_file string, subscription_number string, "
                                     "period_label string, amount string, loaded_at timestamp_ntz") \
            .write.parquet(f"{folder}/billed_{measure}.parquet")
