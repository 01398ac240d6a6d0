"""Identity resolution: group accounts into households by shared email address or browsing session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from shopsignal.customers.profiles import known_customers
from shopsignal.functions.privacy import clean_email
from shopsignal.operators.components import label_groups
from shopsignal.operators.joins import lookup_join


def resolve_identities(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Return every known customer with the ``group_id`` and ``group_size`` of their connected component.

    Accounts that share an email or session are linked to their minimum customer id rather than pairwise,
    so a placeholder email shared by thousands of accounts adds only one edge per account.
    """
    by_email = profiles.select(
        "customer_id", concat(lit("email "), clean_email(col("email"))).alias("clue")
    )
    by_session = events.select("customer_id", concat(lit("session "), "session_id"))
    match_keys = by_email.union(by_session).dropna().distinct()
    key_stats = match_keys.groupBy("clue").agg(
        F.min("customer_id").alias("anchor"), count("*").alias("holders")
    )
    edges = lookup_join(
        match_keys, key_stats.filter("holders > 1"), "clue", how="inner"
    ).select("customer_id", "anchor")
    return label_groups(known_customers(profiles, events), edges)
