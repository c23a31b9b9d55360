"""Dataclasses for declaring table schemas, keys and partitioning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, IntegerType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column definition and the constraints enforced at load time."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Partitioning:
    """A partition column: either a table column or a hidden one computed by the SQL expression ``derived``."""

    name: str
    type: DataType
    derived: str | None = None


# On overwrite, Spark clears an unpartitioned directory before computing the new rows, but replaces a
# partition only afterwards. Small tables use a single partition so that a failed write cannot lose data.
SINGLE_PARTITION = Partitioning("part", IntegerType(), derived="0")


@dataclass(frozen=True)
class Table:
    """A table definition: its location, columns and key.

    ``lineage`` columns record each row's source, which makes loads and streams idempotent.
    They are stored with the rows but returned only on request.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partitioning: Partitioning = SINGLE_PARTITION
    lineage: tuple[Field, ...] = ()

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        """The column names in schema order, excluding lineage columns."""
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[str]:
        """The non-key column names, excluding lineage columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def lineage_columns(self) -> list[str]:
        """The lineage column names in schema order."""
        return [field.name for field in self.lineage]

    def schema(self, lineage: bool = False) -> StructType:
        """Return the Spark schema. All columns are nullable because Parquet does not enforce constraints."""
        fields = self.fields + self.lineage if lineage else self.fields
        return StructType([StructField(field.name, field.type) for field in fields])
