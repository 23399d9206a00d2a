"""Schema evolution for stored tables without rewriting data files."""

import json
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.operators.rows import union_all
from cartlake.sources import Table, Warehouse

# Lossless type conversions.
TYPE_WIDENINGS = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


class SchemaError(ValueError):
    """Raised when a schema change or an append would lose or corrupt data."""


class _Column(NamedTuple):
    """A column definition. ``identity`` is stable across renames and differs for a reused name."""

    identity: str
    name: str
    type: str


class EvolvingTable:
    """A table with one data directory per schema version.

    Reads project all versions onto the latest schema: renamed columns use their new name,
    widened columns use their new type, and added columns are null in older rows.
    """

    def __init__(self, warehouse: Warehouse, name: str, layer: str = "bronze"):
        self._versions = warehouse.section(name)
        self._layer = layer
        self._files = warehouse.files
        self._schema_folder = f"{self._versions.root}/schemas"

    def create(self, ddl: str) -> None:
        """Create the initial schema if the table has none."""
        if not self._schemas():
            self._add_schema(0, _parse_columns(ddl, version=0))

    def alter(
        self,
        *,
        add: str | None = None,
        rename: Mapping[str, str] | None = None,
        widen: Mapping[str, str] | None = None,
        drop: Collection[str] = (),
    ) -> None:
        """Apply schema changes atomically. Refer to columns by their old names; ``add`` is DDL."""
        rename, widen = rename or {}, widen or {}
        schemas = self._schemas()
        types = {column.name: column.type for column in schemas[-1]}
        if unknown_columns := {*rename, *widen, *drop} - types.keys():
            raise SchemaError(f"no such columns: {sorted(unknown_columns)}")
        for name, target_type in widen.items():
            if not _is_safe_cast(types[name], target_type):
                raise SchemaError(
                    f"{name} cannot change from {types[name]} to {target_type}"
                )
        columns = [
            _Column(column_id, rename.get(name, name), widen.get(name, type_name))
            for column_id, name, type_name in schemas[-1]
            if name not in drop
        ]
        if add:
            columns += _parse_columns(add, version=len(schemas))
        if len({column.name.lower() for column in columns}) < len(columns):
            raise SchemaError("two columns would have the same name")
        self._add_schema(len(schemas), columns)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which must have exactly the current schema's columns, in any order."""
        schemas = self._schemas()
        expected = {column.name: column.type for column in schemas[-1]}
        actual = dict(df.dtypes)
        if actual.keys() != expected.keys() or not all(
            _is_safe_cast(actual[n], expected[n]) for n in expected
        ):
            raise SchemaError(f"rows of {actual} do not fit {expected}")
        self._versions.append(self._table(len(schemas) - 1, schemas[-1]), df)

    def read(self) -> DataFrame:
        """Read the rows of all versions using the latest schema."""
        schemas = self._schemas()

        def read_with_latest_schema(version: int) -> DataFrame:
            columns_by_id = {
                column.identity: F.col(column.name) for column in schemas[version]
            }
            df = self._versions.read_or_empty(self._table(version, schemas[version]))
            return df.select(
                *(
                    columns_by_id.get(column_id, F.lit(None))
                    .cast(type_name)
                    .alias(name)
                    for column_id, name, type_name in schemas[-1]
                )
            )

        return union_all(map(read_with_latest_schema, range(len(schemas))))

    def _table(self, version: int, columns: list[_Column]) -> Table:
        ddl = ", ".join(f"`{column.name}` {column.type}" for column in columns)
        return Table(f"version_{version}", self._layer, ddl)

    def _schemas(self) -> list[list[_Column]]:
        folder = self._schema_folder
        texts = (
            self._files.read_text(f"{folder}/{name}")
            for name in self._files.children(folder)
        )
        return [[_Column(*column) for column in json.loads(text)] for text in texts]

    def _add_schema(self, version: int, columns: list[_Column]) -> None:
        self._files.write_text(
            f"{self._schema_folder}/{version:06}.json", json.dumps(columns)
        )


def _parse_columns(ddl: str, version: int) -> list[_Column]:
    return [
        _Column(f"{column.name}@{version}", column.name, column.dataType.simpleString())
        for column in StructType.fromDDL(ddl)
    ]


def _is_safe_cast(source_type: str, target_type: str) -> bool:
    return source_type == target_type or target_type in TYPE_WIDENINGS.get(
        source_type, ()
    )
