"""Connected components of large graphs, and the customer entities they identify."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import cut_lineage, materialize


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free checksum of an edge list."""
    checksum = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(smallest, "src")
        .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(smallest, "src").where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), "low")
    return moved.unionByName(smallest).select("src", F.col("low").alias("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: (``node``, ``component``).

    ``edges`` has two columns of one orderable type; self-loops and NULL ends
    link nothing. Alternating star contractions keep the edge list no longer
    than it began and need a number of rounds that grows with the logarithm of
    the longest chain. Each round is checkpointed to the shared folder; only a
    row count and a checksum reach the driver.
    """
    left, right = (F.col(c) for c in edges.columns)
    stars = cut_lineage(
        edges.where(left != right).select(F.greatest(left, right).alias("src"), F.least(left, right).alias("dst")).distinct()
    )
    before = _fingerprint(stars)
    while True:
        stars = cut_lineage(_small_star(_large_star(stars)))
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("dst").alias("node")).distinct()
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def customer_identity_resolution(cleaned: DataFrame) -> DataFrame:
    """Entity per customer key: the smallest key of its component and the component size.

    Keys that share a raw customer id are linked to the smallest key of that id,
    so an id used by very many keys adds one edge per key. The lines are read
    once: the distinct (key, id) pairs are stored in the order of the keys. A key's number is
    the place of its first pair, and the graph links these numbers, which are far shorter than keys.
    """
    pairs = cleaned.select("customer_key", F.col("customer_id_raw").alias("link")).distinct().orderBy("customer_key")
    placed = pairs.withColumn("_place", F.monotonically_increasing_id())
    uses = materialize(placed.withColumn("node", F.min("_place").over(Window.partitionBy("customer_key"))), "customer-keys")
    keys = uses.where(F.col("_place") == F.col("node")).select("node", "customer_key")
    links = uses.where(F.col("link").isNotNull()).select("node", "link")
    hubs = links.groupBy("link").agg(F.min("node").alias("hub"))
    components = connected_components(links.join(hubs, "link").select("node", "hub"))
    members = keys.join(components, "node", "left").select("customer_key", F.coalesce("component", "node").alias("entity"))
    sizes = members.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_size"))
    named = sizes.join(keys.select(F.col("node").alias("entity"), F.col("customer_key").alias("entity_id")), "entity")
    return members.join(named, "entity").select("customer_key", "entity_id", "entity_size")


# DuckDB reference: brute-force reachability over keys sharing an id (recursive CTE).
CUSTOMER_IDENTITY_RESOLUTION_TAIL = """SELECT k AS customer_key, min(r) AS entity_id, count(DISTINCT r) AS entity_size
FROM reach GROUP BY k"""
CUSTOMER_IDENTITY_RESOLUTION_CTES = """links AS (
  SELECT DISTINCT a.customer_key AS k1, b.customer_key AS k2
  FROM cleaned a JOIN cleaned b ON a.customer_id_raw = b.customer_id_raw),
reach AS (
  SELECT DISTINCT customer_key AS k, customer_key AS r FROM cleaned
  UNION SELECT reach.k, links.k2 FROM reach JOIN links ON reach.r = links.k1)"""
