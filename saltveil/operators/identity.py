"""Identity clusters: customer ids linked through shared emails or phones.

Links are never materialised as all pairs of a group. Every customer of a
group (one normalised email or phone) is linked to the group's smallest id
only, a star with as many edges as members, so a household or a shared
company address holding a third of all customers still costs one edge per
customer. Connected components are then found by linking roots to roots; each
round is checkpointed to the shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.functions import normalized_email, normalized_phone
from saltveil.operators.common import union_all
from saltveil.session import ensure_checkpoint_dir


def star_edges(members: DataFrame, node: str, group: str) -> DataFrame:
    """Edges (src, dst) from every member of a group to the group's smallest member."""
    ensure_checkpoint_dir(members.sparkSession)
    m = members.select(F.col(node).alias("src"), F.col(group).alias("_g")).where(F.col("_g").isNotNull())
    # Most groups have a single member, which needs no link.
    # Checkpointed, so that Spark can split the partitions of hot groups in the join.
    anchors = (m.groupBy("_g").agg(F.min("src").alias("dst"), F.max("src").alias("_last"))
               .where(F.col("dst") != F.col("_last")).select("_g", "dst").checkpoint())
    return m.join(anchors, "_g", "inner").select("src", "dst").where(F.col("src") != F.col("dst"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, label: the smallest node of each connected component.

    Each round points every linked node at its smallest neighbour, follows these
    pointers to their roots by doubling, and keeps only the links between
    different roots. At most half of the linked roots survive a round, so rounds
    grow with the logarithm of the longest chain. Every join meets a checkpointed
    table with one row per node, which lets Spark split the partitions of hot nodes.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    levels = []
    while not links.isEmpty():
        parents = _to_roots(_smallest_neighbours(links))
        levels.append(parents)
        for end in ("src", "dst"):
            links = (links.join(parents.withColumnRenamed("node", end), end)
                     .drop(end).withColumnRenamed("parent", end))
        links = links.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint()
    nodes = nodes.select("node").distinct()
    if not levels:
        return nodes.withColumn("label", F.col("node"))
    labels = levels.pop()
    while levels:
        higher = labels.select(F.col("node").alias("parent"), F.col("parent").alias("_top"))
        labels = (levels.pop().join(higher, "parent", "left")
                  .select("node", F.coalesce("_top", "parent").alias("parent")).checkpoint())
    return nodes.join(labels, "node", "left").select("node", F.coalesce("parent", "node").alias("label"))


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    """node, parent: the smallest among each linked node and its neighbours."""
    both = links.unionAll(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_least"))
            .select("node", F.least("node", "_least").alias("parent")).checkpoint())


def _to_roots(parents: DataFrame) -> DataFrame:
    """The same table with every parent replaced by the root above it."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_above"))
        jumped = parents.join(above, "parent").select("node", "parent", "_above").checkpoint()
        parents = jumped.select("node", F.col("_above").alias("parent"))
        if jumped.where(F.col("parent") != F.col("_above")).isEmpty():
            return parents


def identity_clusters(customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """customer_id, cluster_id for every distinct customer of ``customers``.

    Customers link when their normalised emails or phones are equal, or when
    a ticket of one carries the other's normalised email. Nodes are the
    customers of the table; guest tickets link nobody.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    # Checkpointed, since every step below reads these rows; else each would normalise them again.
    cust = customers.select("customer_id",
                            normalized_email("email").alias("_email"),
                            normalized_phone("phone").alias("_phone")).distinct().checkpoint()
    # Checkpointed, so that Spark can split the tickets of a busy customer or address.
    nodes = cust.select(F.col("customer_id").alias("node")).distinct().checkpoint()
    addresses = cust.select("_email").where(F.col("_email").isNotNull()).distinct().checkpoint()
    ticket_links = (tickets.where(F.col("customer_id").isNotNull())
                    .select("customer_id", normalized_email("email").alias("_email"))
                    .join(nodes.withColumnRenamed("node", "customer_id"), "customer_id", "left_semi")
                    .join(addresses, "_email", "left_semi").select("customer_id", "_email").distinct().checkpoint())
    by_email = union_all([cust.select("customer_id", "_email"), ticket_links])
    edges = union_all([star_edges(by_email, "customer_id", "_email"),
                       star_edges(cust, "customer_id", "_phone")])
    labels = connected_components(nodes, edges)
    return labels.select(F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"))
