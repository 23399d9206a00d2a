"""Failure counts for data quality rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.rows import aggregate_to_rows


def count_rule_failures(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return ``rule_name``, ``checked_rows`` and ``failed_rows`` for each rule in a single pass.

    A rule is true where a row passes, false where it fails and null where it does not apply.
    """
    results = df.select(*(rule.alias(name) for name, rule in rules.items()))
    row_specs = (
        {
            "rule_name": name,
            "checked_rows": F.count(name),
            "failed_rows": F.count_if(~F.col(name)),
        }
        for name in rules
    )
    return aggregate_to_rows(results, row_specs)
