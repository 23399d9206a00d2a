"""Identity resolution for accounts that likely belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.components import connected_components
from cartlake.operators.joins import lookup_join
from cartlake.sources import TableFolder
from cartlake.sources.inputs import CUSTOMER_CHANGES


def resolve_identities(changes: DataFrame) -> DataFrame:
    """Group customers into connected components by shared current or past email addresses.

    Each customer is linked only to the lowest customer ID with the same email. This gives the same
    components as linking all pairs, but keeps the edge count linear even when millions of accounts
    share a placeholder address.
    """
    customer_emails = (
        changes.select("customer_id", F.lower(F.trim("email")).alias("email"))
        .filter(F.col("email") != "")
        .distinct()
    )
    shared_emails = (
        customer_emails.groupBy("email")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup_join(customer_emails, shared_emails, "email", "inner").select(
        "customer_id", "first_holder"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    members = (
        changes.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .select("customer_id", F.coalesce("root", "customer_id").alias("group_id"))
    )
    non_root_counts = components.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    return lookup_join(members, non_root_counts, "group_id").select(
        "customer_id", "group_id", (F.zeroifnull("others") + 1).alias("group_size")
    )


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate accounts linked directly or transitively by shared email addresses."""
    return resolve_identities(TableFolder(spark, source_dir).read(CUSTOMER_CHANGES))
