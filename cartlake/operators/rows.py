"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_all``, but prepend a column ``label_col`` with each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def concat_single_rows(*dfs: DataFrame) -> DataFrame:
    """Concatenate single-row DataFrames column-wise without a join."""
    union_df = union_all(dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Return one row per mapping of aggregates and literals, computed in one pass over ``df``."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row_spec.items()))
        for row_spec in row_specs
    )
    return df.agg(F.array(*structs).alias("records")).select(F.inline("records"))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, and evaluate it only once per row.

    After a plain ``withColumn``, the optimizer inlines the expression into every filter on it.
    Wrapping it in a generator blocks that predicate pushdown.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))
