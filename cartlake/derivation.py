"""Define derived tables and rebuild them from their inputs."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cartlake.concurrency import map_concurrently
from cartlake.sources import Table, TableFolder, Warehouse


class Derivation(NamedTuple):
    """A transform and its input tables.

    By default the result overwrites the whole table. With ``keeps_other_partitions``, only the
    partitions present in the result are overwritten, which preserves history.
    """

    transform: Callable[..., DataFrame]
    inputs: Sequence[Table]
    keeps_other_partitions: bool = False


def build_tables(
    derivations: Mapping[Table, Derivation], source: TableFolder, warehouse: Warehouse
) -> None:
    """Rebuild mutually independent tables concurrently, raising if any build fails."""

    def build_table(table: Table) -> None:
        transform, inputs, keeps_other_partitions = derivations[table]
        write = (
            warehouse.replace_partitions
            if keeps_other_partitions
            else warehouse.overwrite
        )
        write(table, transform(*map(source.read, inputs)))

    map_concurrently(warehouse.spark, build_table, derivations)
