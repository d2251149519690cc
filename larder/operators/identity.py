"""Identity resolution: accounts linked through shared emails, transitively.

Accounts and their normalised emails (registered and from profile edits)
form a bipartite graph; each connected group of accounts is one person,
identified by its smallest account id. Labels are found by min-label
propagation: every round, each email takes the smallest label among its
accounts, each account the smallest label among its emails, and then the
label of its label (pointer jumping, so chains shrink geometrically). The
label steps are grouped ``min`` aggregations, partially aggregated before
their shuffles, and joined back so that adaptive execution can split an email
or a person with a large share of all accounts. Rounds stop when no label changes; the labels are checkpointed to
the shared checkpoint folder every round, which keeps the plan small and
lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import normalize_text
from larder.functions.layout import own_shuffle
from larder.session import ensure_checkpoint_dir


def account_emails(customers: DataFrame, customer_updates: DataFrame) -> DataFrame:
    """Distinct (customer_id, normalised email) of known accounts; NULL emails link nothing."""
    registered = customers.select("customer_id", normalize_text("email").alias("email"))
    known = customers.select("customer_id")
    edited = customer_updates.join(known, "customer_id", "left_semi").select(
        "customer_id", normalize_text("email").alias("email")
    )
    return registered.unionByName(edited).where(F.col("email").isNotNull()).distinct()


def connected_accounts(accounts: DataFrame, links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(customer_id, person_id): the smallest account id reachable through shared emails."""
    spark = accounts.sparkSession
    ensure_checkpoint_dir(spark)
    links = links.checkpoint(eager=True)
    labels = accounts.select("customer_id", F.col("customer_id").alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        email_labels = links.join(labels, "customer_id").groupBy("email").agg(F.min("label").alias("label"))
        offered = links.join(own_shuffle(email_labels), "email").groupBy("customer_id").agg(F.min("label").alias("offered"))
        propagated = labels.join(offered, "customer_id", "left").select(
            "customer_id",
            "label",
            F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("_next"),
        )
        # Pointer jumping: an account also takes the label of its label (an
        # account of the same group), which halves long chains every round.
        jumps = propagated.select(F.col("customer_id").alias("_next"), F.col("_next").alias("_jump"))
        updated = (
            propagated.join(jumps, "_next", "left")
            .select(
                "customer_id",
                F.least(F.col("_next"), F.coalesce(F.col("_jump"), F.col("_next"))).alias("_new"),
                "label",
            )
            .select("customer_id", F.col("_new").alias("label"), (F.col("_new") < F.col("label")).alias("_changed"))
            .checkpoint(eager=True)
        )
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.select("customer_id", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"identity resolution did not converge in {max_rounds} rounds")
    return labels.withColumnRenamed("label", "person_id")


def customer_identity_resolution(customers: DataFrame, customer_updates: DataFrame) -> DataFrame:
    """One row per account: its person (smallest linked account id) and the person's number of accounts."""
    people = connected_accounts(customers.select("customer_id"), account_emails(customers, customer_updates))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return people.join(own_shuffle(sizes), "person_id").select("customer_id", "person_id", "group_size")


# --- Oracle SQL (DuckDB) ---

CUSTOMER_IDENTITY_RESOLUTION_SQL = """
WITH RECURSIVE links AS (
    SELECT customer_id, lower(trim(email)) AS email FROM shop_customers WHERE email IS NOT NULL
    UNION
    SELECT customer_id, lower(trim(email)) FROM customer_updates
    WHERE email IS NOT NULL AND customer_id IN (SELECT customer_id FROM shop_customers)),
edges AS (
    SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
    FROM links a JOIN links b ON a.email = b.email),
reach(src, dst) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
people AS (SELECT src AS customer_id, min(dst) AS person_id FROM reach GROUP BY src)
SELECT customer_id, person_id, CAST(count(*) OVER (PARTITION BY person_id) AS BIGINT) AS group_size FROM people
"""
