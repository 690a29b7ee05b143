"""Customer ids and web visitors that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components


def _node(kind: str, value: str) -> Column:
    """A customer id, email or browser id as a node of one graph; NULL for NULL and blank values."""
    text = F.col(value).cast("string")
    return F.when(text.rlike(r"\S"), F.concat(F.lit(f"{kind}:"), text))


def unify_identities(customers: DataFrame, clicks: DataFrame) -> DataFrame:
    """The person behind every customer id and every browser id (``anonymous_id``).

    Identities in one row belong to one person, and so do chains of such rows: customers who share an
    email, and visitors who were once logged in as a customer.  ``person_id`` is the person's smallest
    customer id, NULL for visitors who never logged in.  Rows are reduced to distinct pairs
    before the search for chains, so a busy visitor counts as much as any other.
    """
    emails = customers.select(_node("customer", "customer_id").alias("a"), _node("email", "email").alias("b"))
    logins = clicks.select(_node("customer", "user_id").alias("a"), _node("visitor", "anonymous_id").alias("b"))
    rows = emails.union(logins).distinct()
    nodes = rows.select(F.explode(F.array("a", "b")).alias("id")).where("id IS NOT NULL AND id NOT LIKE 'email:%'").distinct()
    groups = connected_components(rows.where("a IS NOT NULL AND b IS NOT NULL"))
    kind, identity = F.substring_index("id", ":", 1), F.expr("substr(id, locate(':', id) + 1)")
    customer = F.when(kind == "customer", identity).cast("bigint")
    persons = groups.groupBy("component").agg(F.min(customer).alias("person_id"))
    found = nodes.join(groups, "id", "left").join(persons, "component", "left")
    return found.select(kind.alias("kind"), identity.alias("identity"), F.coalesce("person_id", customer).alias("person_id"))
