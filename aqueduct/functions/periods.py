"""Turning a billing sheet's column header into the month it names.

Sheets write their month headers in many styles.  A header's trailing time
(a space or ``T``, then ``h:mm`` and the rest) is dropped, and the first of
these layouts that matches the whole remaining text, as a real calendar
date, names the period:

    yyyy-M-d, yyyy/M/d, M/d/yyyy, M/d/yy, d/M/yyyy, yyyy-M, M/yyyy, M/yy,
    MMM-yy, MMM-yyyy, MMM yyyy, MMMM yyyy

Month names are English and matched ignoring case; ``yyyy`` is four digits
and ``yy`` two, read as 2000 to 2099.  The period is the first day of that
month; a header that matches no layout (``Notes``, ``Meter1``, ``13/23``)
names no period.

Headers are few (one per sheet column) while cells are many, so the rule is
applied to the distinct headers only (:func:`label_periods`), on executors
through ``mapInPandas``, and the small result is joined back to the cells.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

TRAILING_TIME_PATTERN = r"[ T][0-9]{1,2}:[0-9]{2}.*$"

# English month names, January first, lower-cased for matching.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
# Their three-letter abbreviations.
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)

_D = "([0-9]{1,2})"
_Y4 = "([0-9]{4})"
_Y2 = "([0-9]{2})"

# Layouts in order of preference: (name, pattern, order of the captured fields).
# Fields: y year, m month number, d day, a month abbreviation, n full month name.
LAYOUTS = (
    ("yyyy-M-d", f"{_Y4}-{_D}-{_D}", "ymd"),
    ("yyyy/M/d", f"{_Y4}/{_D}/{_D}", "ymd"),
    ("M/d/yyyy", f"{_D}/{_D}/{_Y4}", "mdy"),
    ("M/d/yy", f"{_D}/{_D}/{_Y2}", "mdy"),
    ("d/M/yyyy", f"{_D}/{_D}/{_Y4}", "dmy"),
    ("yyyy-M", f"{_Y4}-{_D}", "ym"),
    ("M/yyyy", f"{_D}/{_Y4}", "my"),
    ("M/yy", f"{_D}/{_Y2}", "my"),
    ("MMM-yy", f"([A-Za-z]{{3}})-{_Y2}", "ay"),
    ("MMM-yyyy", f"([A-Za-z]{{3}})-{_Y4}", "ay"),
    ("MMM yyyy", f"([A-Za-z]{{3}}) {_Y4}", "ay"),
    ("MMMM yyyy", f"([A-Za-z]+) {_Y4}", "ny"),
)
_COMPILED = tuple((name, re.compile(pattern), fields) for name, pattern, fields in LAYOUTS)
_TIME = re.compile(TRAILING_TIME_PATTERN)


def _as_date(fields: str, groups: tuple[str, ...]) -> dt.date | None:
    values = dict(zip(fields, groups))
    year = int(values["y"])
    if len(values["y"]) == 2:
        year += 2000
    if "m" in values:
        month = int(values["m"])
    else:
        names = MONTH_ABBREVIATIONS if "a" in values else MONTH_NAMES
        key = (values.get("a") or values.get("n")).lower()
        if key not in names:
            return None
        month = names.index(key) + 1
    day = int(values.get("d", 1))
    try:
        dt.date(year, month, day)
    except ValueError:
        return None
    return dt.date(year, month, 1)


def parse_period_label(label: str | None) -> dt.date | None:
    """The first day of the month ``label`` names, or None."""
    if label is None:
        return None
    text = _TIME.sub("", label, count=1)
    for _, pattern, fields in _COMPILED:
        match = pattern.fullmatch(text)
        if match:
            found = _as_date(fields, match.groups())
            if found is not None:
                return found
    return None


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({
            "period_label": pdf["period_label"],
            "period": pd.Series([parse_period_label(x) for x in pdf["period_label"]], dtype="object"),
        })


def label_periods(labels: DataFrame) -> DataFrame:
    """``period_label, period`` for a frame of distinct header texts.

    ``mapInPandas`` is opaque to the optimizer, so a filter on ``period``
    downstream can never be pushed back onto the (many) cells.  The parser is
    shipped to executors by value, so they need not have this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return labels.select("period_label").mapInPandas(_parse_batches, "period_label string, period date")
