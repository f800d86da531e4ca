"""Identity clusters: connected components of patient records linked by shared identifiers.

Each row links the identifier values it holds (its key, SSN, driver's licence and passport), so a
row is a star over its values and keyless rows can bridge clusters.  Components are found by
alternating large-star and small-star steps over a distinct edge table: every step is one grouped
minimum (combined map-side, so a hot identifier does not land whole in one task) and one join on
the node, and each step's edges are checkpointed to the shared folder so lineage stays short and a
lost executor costs at most one step.  The loop ends when the edges form one star per component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.text import patient_key
from intakeflow.sources.tables import PATIENT_RAW_COLUMNS

PLACEHOLDER_SSN = "000-00-0000"
KEY_TAG = "k"


def known_ssn() -> F.Column:
    """The social security number, NULL where it is the placeholder."""
    return F.when(F.col("social_sec_num") != PLACEHOLDER_SSN, F.col("social_sec_num"))


def identifier_nodes(raw: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Per row, the array of its identifier nodes ('<tag>:<value>'); rows without any are dropped.

    ``keep`` names columns to carry along.
    """
    key = patient_key("id")
    ssn = known_ssn()
    tagged = [
        F.when(key.isNotNull(), F.concat(F.lit(f"{KEY_TAG}:"), key)),
        F.when(ssn.isNotNull(), F.concat(F.lit("s:"), ssn)),
        F.when(F.col("drivers").isNotNull(), F.concat(F.lit("d:"), F.col("drivers"))),
        F.when(F.col("passport").isNotNull(), F.concat(F.lit("p:"), F.col("passport"))),
    ]
    nodes = F.filter(F.array(*tagged), lambda x: x.isNotNull())
    return raw.select(nodes.alias("nodes"), *keep).filter(F.size("nodes") > 0)


def star_edges(rows: DataFrame) -> DataFrame:
    """Distinct undirected edges as (hi, lo) with hi > lo: each row's first node linked to the others."""
    hub = F.col("nodes")[0]
    pairs = rows.select(hub.alias("a"), F.explode("nodes").alias("b")).filter(F.col("a") != F.col("b"))
    return pairs.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def _smallest_lower(edges: DataFrame) -> DataFrame:
    """Per node with a smaller neighbour: (hi, m) with m the smallest such neighbour."""
    return edges.groupBy("hi").agg(F.min("lo").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest node around each of its smaller neighbours."""
    m = _smallest_lower(edges).withColumnRenamed("hi", "node")
    return (
        edges.join(m, edges.lo == m.node, "left")
        .select("hi", F.coalesce("m", "lo").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Re-hang every node and its smaller neighbours on the smallest of those neighbours."""
    m = _smallest_lower(edges)
    neighbours = (
        edges.join(m, "hi")
        .filter(F.col("lo") != F.col("m"))
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    )
    return neighbours.unionByName(m.select("hi", F.col("m").alias("lo"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node with a smaller neighbour has exactly one, and that one has none."""
    roles = edges.select(F.col("hi").alias("node"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo"))
    )
    bad = (
        roles.groupBy("node")
        .agg(F.sum("as_hi").alias("as_hi"), F.max("as_lo").alias("as_lo"))
        .filter((F.col("as_hi") > 1) | ((F.col("as_hi") > 0) & (F.col("as_lo") > 0)))
    )
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(hi, lo) per node that is not the smallest of its component, with lo that smallest node.

    ``edges`` holds each undirected edge once as (hi, lo), hi > lo.  Large-star and small-star steps
    alternate (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): each keeps the
    components, and together they reach a forest of stars centred on each component's minimum in
    O(log^2 n) rounds.  Every step is one grouped minimum and one join on the node; each step's
    edges are checkpointed to the shared folder, so lineage stays short and a lost executor costs at
    most one step.
    """
    edges = edges.checkpoint()
    while not _is_star_forest(edges):
        edges = _large_star(edges).checkpoint()
        edges = _small_star(edges).checkpoint()
    return edges


def labelled_keys(rows: DataFrame, stars: DataFrame) -> DataFrame:
    """(id, label) per patient key, with the smallest node of its component as label."""
    key_nodes = (
        rows.select(F.explode("nodes").alias("node"))
        .filter(F.col("node").startswith(f"{KEY_TAG}:"))
        .distinct()
    )
    return key_nodes.join(stars, key_nodes.node == stars.hi, "left").select(
        F.substring("node", len(KEY_TAG) + 2, 1 << 30).alias("id"), F.coalesce("lo", "node").alias("label")
    )


def cluster_sizes(keys: DataFrame) -> DataFrame:
    return keys.groupBy("label").agg(F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_keys"))


def identity_clusters(raw: DataFrame) -> DataFrame:
    """Per patient key: cluster_id (smallest key in its cluster) and cluster_keys (distinct keys)."""
    rows = identifier_nodes(raw)
    keys = labelled_keys(rows, connected_components(star_edges(rows)))
    return keys.join(cluster_sizes(keys), "label").select("id", "cluster_id", "cluster_keys")


def golden_records(raw: DataFrame) -> DataFrame:
    """One record per identity cluster that has a key: in each column the last value that is not NULL.

    ``raw`` holds converted lines with file_id and line_no, which give their order.  Lines are first
    reduced per identifier and only then per cluster, so a hot key or cluster stays spread over tasks.
    """
    values = [c for c in PATIENT_RAW_COLUMNS if c != "id"]
    rows = identifier_nodes(raw, ["file_id", "line_no", *values])
    stars = connected_components(star_edges(rows))

    def last_known(column: str) -> F.Column:
        value = known_ssn() if column == "social_sec_num" else F.col(column)
        return F.max(F.when(value.isNotNull(), F.struct("file_id", "line_no", value.alias("value")))).alias(column)

    per_node = rows.groupBy(F.col("nodes")[0].alias("node")).agg(
        F.count(F.lit(1)).alias("lines"), *map(last_known, values)
    )
    per_cluster = (
        per_node.join(stars, per_node.node == stars.hi, "left")
        .groupBy(F.coalesce("lo", "node").alias("label"))
        .agg(F.sum("lines").alias("lines"), *[F.max(c).alias(c) for c in values])
    )
    return per_cluster.join(cluster_sizes(labelled_keys(rows, stars)), "label").select(
        "cluster_id", "cluster_keys", "lines", *[F.col(f"{c}.value").alias(c) for c in values]
    )
