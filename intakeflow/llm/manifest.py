"""A Merkle manifest: one root digest that vouches for every row of a table, and a proof per row.

Rows are the leaves of one tree per group, in id order.  Every two neighbouring nodes are hashed into their
parent, a node left over at the end of a level alone, until one node is left.  The tops of the groups' trees
are the leaves of a last tree, which gives the root.  A row's proof holds its siblings on the way up, so
anyone with the root can check the row without the rest of the table.

The trees are built by time-forward processing.  A node's label grows with its level and place, so parents
come after their children.  A priority queue ordered by label carries each digest forward to the parent;
then the nodes are swept in reverse, and the queue carries the end of each proof back to the leaves.  A task
does this for 4,096 neighbouring nodes.  Between such blocks, Spark's sorted shuffle is the queue: it brings
the tops of the blocks together as the leaves of the next layer.  Each layer is 4,096 times smaller.

A null field is hashed as ``-``.  Rows of a null group form a tree of their own, the first.  Null ids come
first; rows with equal ids are ordered by digest.  A column that the table lacks raises an error, and other
columns don't count.  An empty table gives no rows.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from intakeflow.operators.ordering import number_rows
from intakeflow.session import materialise
from intakeflow.sources.tables import read_table

BLOCK_LEVELS = 12
LEVEL = 1 << 48  # a node's label is its level times this, plus its place in the level
DIGEST_BYTES = 32
ALONE, LEFT, RIGHT = b"-", b"<", b">"  # where a proof step's sibling stands
NODE = "tree long, size long, place long, digest binary"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(*fields: F.Column) -> F.Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def combined(digests: list[bytes]) -> bytes:
    """The parent of one or two nodes: the digest of their hexadecimal texts."""
    return sha256(b"".join(digests).hex().encode()).digest()


def sweep_up(places: list[int], digests: list[bytes], height: int) -> tuple[list[tuple[int, list[bytes]]], bytes]:
    """(label, child digests) of the leaves and all nodes above them, in label order, and the top's digest."""
    queue = [(place, 0, digest) for place, digest in zip(places, digests)]
    heapify(queue)
    nodes = []
    while queue:
        label, _, digest = heappop(queue)
        children = [digest]
        if queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        nodes.append((label, children))
        level, place = divmod(label, LEVEL)
        if level:
            digest = combined(children)
        if level < height:
            heappush(queue, ((level + 1) * LEVEL + place // 2, place % 2, digest))
    return nodes, digest


def sweep_down(nodes: list[tuple[int, list[bytes]]], rest: bytes) -> list[bytes]:
    """The proofs of the leaves in order; ``rest`` leads on from the top."""
    queue, proofs = [(-nodes[-1][0], rest)], []
    for label, children in reversed(nodes):
        proof = heappop(queue)[1]
        if label < LEVEL:
            proofs.append(proof)
            continue
        first = label - LEVEL + label % LEVEL  # one level lower, at twice the place
        if len(children) == 1:
            heappush(queue, (-first, ALONE + proof))
        else:
            heappush(queue, (-first, RIGHT + children[1] + proof))
            heappush(queue, (-first - 1, LEFT + children[0] + proof))
    return proofs[::-1]


def sweep_block(block: pa.Table, levels: int) -> tuple[pa.Table, list[tuple[int, list[bytes]]], bytes]:
    """A block in the order of its places, its nodes and its top."""
    block = block.sort_by("place")
    places, size = block.column("place").to_pylist(), block.column("size")[0].as_py()
    return block, *sweep_up(places, block.column("digest").to_pylist(), min((size - 1).bit_length(), levels))


def blocks_of(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.shiftright("place", levels).alias("block"))


def next_layer(nodes: DataFrame, levels: int) -> DataFrame:
    """The tops of all blocks of ``nodes``."""

    def top(block: pa.Table) -> pa.Table:
        block, _, digest = sweep_block(block, levels)
        tree, size, place = (block.column(name)[0].as_py() for name in ("tree", "size", "place"))
        row = tree, (size - 1 >> levels) + 1, place >> levels, digest
        kinds = [pa.int64()] * 3 + [pa.binary()]
        return pa.table([pa.array([value], kind) for value, kind in zip(row, kinds)], ["tree", "size", "place", "digest"])

    return blocks_of(nodes.select("tree", "size", "place", "digest"), levels).applyInArrow(top, NODE)


def grow(leaves: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """All layers of the trees over ``leaves``, lowest first, and the tops of the trees."""
    layers = [leaves]
    while True:
        tops = materialise(next_layer(layers[-1], levels), "manifest-layer")
        if tops.filter(F.col("size") > 1).isEmpty():
            return layers, tops
        layers.append(tops)


def prove(layers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The lowest layer with a proof per node.  ``tops`` holds each tree's top and the proof that leads on from there."""

    def pass_down(block: pa.Table, above: pa.Table) -> pa.Table:
        block, nodes, _ = sweep_block(block, levels)
        proofs = sweep_down(nodes, above.column("proof")[0].as_py())
        top = pa.array([above.column("top")[0].as_py()] * len(block), pa.binary())
        return block.append_column("top", top).append_column("proof", pa.array(proofs, pa.binary()))

    for layer in reversed(layers):
        above = tops.select("tree", F.col("place").alias("block"), "top", "proof").groupBy("tree", "block")
        columns = ", ".join(f"`{name}` {kind}" for name, kind in layer.dtypes)
        tops = blocks_of(layer, levels).cogroup(above).applyInArrow(pass_down, f"{columns}, top binary, proof binary")
    return tops


def build_manifest(leaves: DataFrame, id_column: str, group_column: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves``, which hold a ``digest``, with the ``top`` of their group's tree, the ``root`` and a ``proof``."""
    placed = materialise(number_rows(leaves, group_column, id_column, "digest"), "leaves")
    groups = placed.groupBy(group_column).agg(F.count("place").alias("size")).withColumn("forest", F.lit(0))
    groups = materialise(number_rows(groups, "forest", group_column), "groups")
    groups = groups.select(F.col(group_column).alias("tree_group"), "size", F.col("place").alias("tree"))
    placed = placed.join(groups, placed[group_column].eqNullSafe(groups["tree_group"])).drop("tree_group")
    layers, tops = grow(placed, levels)
    forest = tops.select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).alias("size"), F.col("tree").alias("place"), "digest")
    forest_layers, roots = grow(forest, levels)
    proven = prove(forest_layers, roots.withColumn("top", F.col("digest")).withColumn("proof", F.lit(b"")), levels)
    tops = proven.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "proof")
    found = prove(layers, tops, levels)
    root = roots.select("digest").first()  # a single row
    return found.select(*leaves.columns, "top", F.lit(root and bytes(root[0])).cast("binary").alias("root"), "proof")


def proof_steps(proof: bytes) -> list[tuple[bytes, bytes]]:
    """(mark, sibling) per level; a lone node has no sibling."""
    steps, at = [], 0
    while at < len(proof):
        size = 0 if proof[at : at + 1] == ALONE else DIGEST_BYTES
        steps.append((proof[at : at + 1], proof[at + 1 : at + 1 + size]))
        at += 1 + size
    return steps


def fold(digest: bytes, proof: bytes) -> bytes:
    """The root that a leaf and its proof lead to."""
    for mark, sibling in proof_steps(proof):
        digest = combined([sibling, digest] if mark == LEFT else [digest, sibling])
    return digest


@F.pandas_udf(BinaryType())
def folded(digests: pd.Series, proofs: pd.Series) -> pd.Series:
    return pd.Series(list(map(fold, digests, proofs)), dtype=object)


@F.pandas_udf(StringType())
def siblings_digest(proofs: pd.Series) -> pd.Series:
    """Digest over the siblings of each proof, from the leaf to the root."""
    return pd.Series([combined([sibling for _, sibling in proof_steps(proof)]).hex() for proof in proofs], dtype=object)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against rows of which every seventh or so has a changed length."""
    docs = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    fields = {name: F.col(name) for name in FIELDS}
    altered = row_digest(*(fields | {"n_chars": F.col("n_chars") + 1}).values())
    leaves = docs.select("doc_id", "lang", row_digest(*fields.values()).alias("digest"), F.when(changed, altered).alias("altered"))
    found = build_manifest(materialise(leaves, "row-digests"), "doc_id", "lang")
    found = found.withColumn("folded", folded(F.coalesce("altered", "digest"), "proof"))

    def text(name: str) -> F.Column:
        return F.lower(F.hex(name))

    return found.select(
        "doc_id",
        text("digest").alias("leaf"),
        text("top").alias("subroot"),
        text("root").alias("root"),
        siblings_digest("proof").alias("proof_sha256"),
        text("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
