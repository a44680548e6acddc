"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of names and emails: space and no-break space.
EDGE_SPACES = " \u00a0"


def clean_text(c: Column) -> Column:
    """Strip spaces and no-break spaces from both ends, then lower-case.

    Tabs and inner spaces stay; lower-casing is Unicode-aware.
    """
    return F.lower(F.btrim(c, F.lit(EDGE_SPACES)))


def parse_long_strict(c: Column, what: str) -> Column:
    """Parse text as a 64-bit integer; NULL stays NULL, anything else fails the job.

    The failure does not depend on the session's ANSI setting.
    """
    parsed = c.try_cast("long")
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(f"not an integer in {what}: "), c))).otherwise(
        parsed
    )
