"""Column expressions shared by the operators: rounding, cell parsing, statuses, periods."""

from aqueduct.functions.numeric import pct_or_zero, ratio_or_zero, rnd
from aqueduct.functions.periods import label_periods, parse_period_label
from aqueduct.functions.status import user_type
from aqueduct.functions.text import (
    is_missing,
    is_non_numeric,
    is_numeric,
    parse_amount,
    parse_key,
    parse_key_or_zero,
    strip_unicode,
)

__all__ = [
    "is_missing",
    "is_non_numeric",
    "is_numeric",
    "parse_amount",
    "parse_key",
    "parse_key_or_zero",
    "pct_or_zero",
    "label_periods",
    "parse_period_label",
    "ratio_or_zero",
    "rnd",
    "strip_unicode",
    "user_type",
]
