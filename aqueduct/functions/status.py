"""Classification of a surveyor's free-text connection status into a user type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqueduct.functions.text import strip_unicode

LEGAL = "Legal"
ILLEGAL = "Illegal"
NON_USER = "Non-user"
NO_DATA = "No Data"
UNEXPECTED = "Unexpected"

# Recognised spellings, compared after stripping edge white space and lower-casing.
LEGAL_SPELLINGS = ("water meter", "water_meter", "water-meter", "meter", "water metre")
ILLEGAL_SPELLINGS = ("illegal connection", "illegal_connection", "illegal-connection")
NON_USER_SPELLINGS = ("non-user", "non_user", "non user")

USER_TYPES = (LEGAL, ILLEGAL, NON_USER)


def user_type(status: Column) -> Column:
    """Legal, Illegal, Non-user, No Data (null or blank) or Unexpected (anything else).

    Inner white space must match exactly, and letters are lower-cased as Unicode,
    so full-width letters stay unrecognised.
    """
    s = F.lower(strip_unicode(status))
    return (
        F.when(status.isNull() | (s == ""), F.lit(NO_DATA))
        .when(s.isin(*LEGAL_SPELLINGS), F.lit(LEGAL))
        .when(s.isin(*ILLEGAL_SPELLINGS), F.lit(ILLEGAL))
        .when(s.isin(*NON_USER_SPELLINGS), F.lit(NON_USER))
        .otherwise(F.lit(UNEXPECTED))
    )
