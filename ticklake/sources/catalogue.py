"""The writer-schema catalogue: schema id -> Avro schema text.

Decoders need every writer schema on every executor, and output columns
must be known when the plan is built, so the catalogue is read to the
driver once. It is metadata (a handful of versions per subject); its size
is checked before it is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ticklake.functions import avro

MAX_SCHEMAS = 10_000


@dataclass(frozen=True)
class SchemaCatalogue:
    """Writer schemas by id."""

    schemas: dict[int, str]

    @classmethod
    def from_table(cls, table: DataFrame, *, max_schemas: int = MAX_SCHEMAS) -> "SchemaCatalogue":
        rows = table.select("schema_id", "schema_json").limit(max_schemas + 1).collect()
        if len(rows) > max_schemas:
            raise ValueError(f"schema catalogue holds more than {max_schemas} schemas")
        return cls({int(r.schema_id): r.schema_json for r in rows if r.schema_id is not None})

    def ids(self) -> list[int]:
        return sorted(self.schemas)

    def parsed(self, schema_id: int):
        return avro.parse_schema(self.schemas[schema_id])

    def record_type(self, schema_id: int) -> T.StructType:
        """Spark layout of records written with ``schema_id``."""
        return avro.spark_type(self.parsed(schema_id))

    def union_type(self) -> T.StructType:
        """Layout holding the fields of every version, in version order."""
        return avro.merge_struct_types([self.record_type(i) for i in self.ids()])
