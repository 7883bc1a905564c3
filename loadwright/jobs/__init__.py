"""End-to-end jobs that read from paths or DataFrames, transform the data and write the result."""

from __future__ import annotations

from importlib import resources

from pyspark.sql.types import StructType

from loadwright.schema import from_field_list


def load_bundled_schema(name: str) -> StructType:
    """Load a schema from a field list bundled in `loadwright/jobs/schemas`."""
    schema_file = resources.files(__name__) / "schemas" / f"{name}.json"
    return from_field_list(schema_file.read_text(encoding="utf-8"))
