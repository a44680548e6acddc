"""Deterministic surrogate keys.

A key is the lower-case hex MD5 of its parts as text joined by ``-``. A NULL
part is written as a fixed marker so that ``(NULL, 'a')`` and ``('', 'a')``
hash differently. Parts are rendered as: integers in decimal, dates as
``yyyy-MM-dd``, timestamps as ``yyyy-MM-dd'T'HH:mm:ss`` with ``.`` and six
fraction digits only when the fraction is non-zero, text as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text written in place of a NULL key part; must stay fixed so keys are stable.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def key_text(c: Column, dtype: T.DataType | None = None) -> Column:
    """Render one key part as text following the rules above."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        micros = F.pmod(F.unix_micros(c.cast("timestamp")), F.lit(1_000_000))
        base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.date_format(c, "SSSSSS")))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def surrogate_key(df: DataFrame, *names: str) -> Column:
    """MD5 key over the named columns of ``df``, types taken from its schema."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(key_text(F.col(n), fields[n]), F.lit(NULL_PART)) for n in names]
    return F.md5(F.concat_ws("-", *parts))
