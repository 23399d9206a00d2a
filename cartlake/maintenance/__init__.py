"""Table maintenance: conversion, partitioning, retention, compaction and schema evolution."""

from cartlake.maintenance.conversion import convert_files_to_tables
from cartlake.maintenance.partitioning import partitioned_bronze_tables
from cartlake.maintenance.retention import table_retention

__all__ = [
    "convert_files_to_tables",
    "partitioned_bronze_tables",
    "table_retention",
]
