"""Raw sources: declared schemas and schema-checked readers."""

from tidemark.sources.reader import (
    SchemaDriftError,
    Sources,
    conform,
    load_seed,
    read_source,
    schema_problems,
    source_path,
)
from tidemark.sources import schemas

__all__ = [
    "SchemaDriftError",
    "Sources",
    "conform",
    "load_seed",
    "read_source",
    "schema_problems",
    "source_path",
    "schemas",
]
