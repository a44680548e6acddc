"""Flat schemas written as ``"name type, name type"`` text, built without a JVM."""

from __future__ import annotations

from pyspark.sql import types as T

# Spark type names used in the declared schemas.
TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def flat_schema(spec: str) -> T.StructType:
    """A nullable ``StructType`` from ``"name type, ..."`` with the types above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, TYPES[type_name], True))
    return T.StructType(fields)
