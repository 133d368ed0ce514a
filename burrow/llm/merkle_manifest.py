"""A Merkle manifest of a dataset: one root that stands for all rows, and a proof for each row.

The rows of each part are leaves in order, and every ``FAN_OUT`` consecutive nodes have one
parent.  The tops of all parts are joined to the root in the same way.  Only every
``STORED_LEVELS``-th level is kept.  When proofs are needed, the nodes between two kept levels are
computed again from the lower one, one aligned subtree of ``SUBTREE`` nodes at a time, and are then
thrown away.  So neither a part nor a level is ever gathered in one task, however many rows it has.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burrow.operators.ranking import global_rank
from burrow.session import checkpoint_root

FAN_OUT = 8
STORED_LEVELS = 3
SUBTREE = FAN_OUT ** STORED_LEVELS
#: Sizes of up to this many parts are sent to every executor; more are joined by a shuffle.
BROADCAST_PARTS = 100_000

_NODES = "part string, pos long, total long, digest string"
_PATH = "before array<string>, after array<string>, subroot string, root string"


def row_digest(*fields: Column) -> Column:
    """SHA-256 over all fields: each as its byte count, a colon and its text, or ``-`` for null."""
    texts = [x.cast("string") for x in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts)), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _subtree(nodes: list[str], total: int) -> list[list[str]]:
    """The levels of one aligned subtree, from its kept nodes to its top.

    ``total`` counts the nodes of the whole part on the lowest level; its top has no parent.
    """
    levels = [nodes]
    while total > 1 and len(levels) <= STORED_LEVELS:
        low = levels[-1]
        levels.append([_hash("".join(low[i:i + FAN_OUT])) for i in range(0, len(low), FAN_OUT)])
        total = -(-total // FAN_OUT)
    return levels


def _siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands before and after a node and each of its ancestors, inside their runs."""
    before, after = [], []
    for nodes in levels[:-1]:
        run = at - at % FAN_OUT
        before.append("".join(nodes[run:at]))
        after.append("".join(nodes[at + 1:run + FAN_OUT]))
        at //= FAN_OUT
    return before, after


def _in_order(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by("pos").combine_chunks()


def _top(nodes: pa.Table) -> pa.Table:
    nodes = _in_order(nodes)
    part, pos, total = (nodes[c][0].as_py() for c in ("part", "pos", "total"))
    top = _subtree(nodes["digest"].to_pylist(), total)[-1][0]
    return pa.table({"part": [part], "pos": [pos // SUBTREE], "total": [-(-total // SUBTREE)], "digest": [top]})


def kept_levels(leaves: DataFrame) -> list[DataFrame]:
    """The kept levels of all parts, from the leaves to one top per part."""
    levels, total = [leaves], leaves.agg(F.max("total")).first()[0] or 1
    while total > 1:
        subtrees = levels[-1].select("part", "pos", "total", "digest").groupBy(
            "part", F.floor(F.col("pos") / SUBTREE))
        levels.append(subtrees.applyInArrow(_top, _NODES).checkpoint())
        total = -(-total // SUBTREE)
    return levels


def _with_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The siblings of every node of a subtree, followed by those of the subtree's top."""
    nodes, top = _in_order(nodes), above.to_pylist()[0]
    levels = _subtree(nodes["digest"].to_pylist(), nodes["total"][0].as_py())
    paths = [_siblings(levels, i) for i in range(nodes.num_rows)]
    kinds = pa.list_(pa.string())
    return pa.table({
        "part": nodes["part"], "pos": nodes["pos"], "digest": nodes["digest"],
        "before": pa.array([b + top["before"] for b, _ in paths], kinds),
        "after": pa.array([a + top["after"] for _, a in paths], kinds),
        "subroot": pa.array([top["subroot"]] * len(paths), pa.string()),
        "root": pa.array([top["root"]] * len(paths), pa.string())})


def _proved(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The proof of every row of a subtree, and the root that follows from the received row."""
    nodes, top = _in_order(nodes), above.to_pylist()[0]
    levels = _subtree(nodes["digest"].to_pylist(), nodes["total"][0].as_py())
    proofs, folded = [], []
    for i, digest in enumerate(nodes["received"].to_pylist()):
        before, after = _siblings(levels, i)
        path = list(zip(before + top["before"], after + top["after"]))
        proofs.append(_hash("".join(b + a for b, a in path)))
        for b, a in path:
            digest = _hash(b + digest + a)
        folded.append(digest)
    n = nodes.num_rows
    return pa.table({
        "doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": pa.array([top["subroot"]] * n, pa.string()),
        "root": pa.array([top["root"]] * n, pa.string()), "proof_sha256": pa.array(proofs, pa.string()),
        "folded_root": pa.array(folded, pa.string()), "verified": pa.array([x == top["root"] for x in folded], pa.bool_())})


def _down(level: DataFrame, above: DataFrame, what, schema: str) -> DataFrame:
    """Apply ``what`` to each subtree of ``level`` together with the path above its top."""
    return (level.groupBy("part", F.floor(F.col("pos") / SUBTREE))
            .cogroup(above.groupBy("part", "pos")).applyInArrow(what, schema))


def _leaves(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of each part from 0, and add how many it has."""
    ranked = global_rank(rows, [F.col("part"), *order], "rank")
    parts = ranked.groupBy("part").agg(F.min("rank").alias("first"), F.count("*").alias("total"))
    if parts.count() <= BROADCAST_PARTS:
        parts = F.broadcast(parts)
    return ranked.join(parts, "part").withColumn("pos", F.col("rank") - F.col("first")).drop("rank", "first")


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and prove each row against its root.

    ``rows`` has doc_id, part (text), digest (of the row as it was when the manifest was made) and
    received (its digest now).  Rows of a part are in the order of doc_id, nulls first, and then
    of their digest; parts are in the byte order of their names, a null part first.  Result:
    doc_id, leaf, subroot (top of the part), root, proof_sha256 (over all siblings on the way up),
    folded_root (what the received row and those siblings give) and verified (whether it is the root).

    Repeated rows are leaves of their own.  No rows give no result.
    """
    checkpoint_root(rows.sparkSession)
    kind = rows.schema["doc_id"].dataType.simpleString()
    part = F.coalesce(F.concat(F.lit("="), "part"), F.lit(""))  # text that keeps a null apart, and first
    leaves = _leaves(rows.select("doc_id", part.alias("part"), "digest", "received"), [F.col("doc_id"), F.col("digest")])
    levels = kept_levels(leaves)

    tops = levels[-1].select(F.lit("").alias("part"), F.col("part").alias("name"), "digest")
    names = global_rank(tops, [F.col("name")], "rank").withColumn("pos", F.col("rank") - 1)
    joined = kept_levels(names.select("part", "pos", F.lit(names.count()).cast("long").alias("total"), "digest"))
    none = F.array().cast("array<string>")
    # aliases tell these columns from the same ones of the level that they are matched with
    above = joined[-1].select(F.col("part").alias("part"), F.col("pos").alias("pos"), none.alias("before"), none.alias("after"),
                              F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    path_schema = f"part string, pos long, digest string, {_PATH}"
    for level in reversed(joined[:-1] or joined):
        above = _down(level, above, _with_paths, path_schema)
    above = (above.join(names.select("pos", "name"), "pos")
             .select(F.col("name").alias("part"), F.lit(0).cast("long").alias("pos"), "before", "after",
                     F.col("digest").alias("subroot"), "root"))
    for level in reversed(levels[1:-1]):
        above = _down(level, above, _with_paths, path_schema).drop("digest")
    return _down(levels[0], above, _proved, f"doc_id {kind}, leaf string, subroot string, root string, "
                                            "proof_sha256 string, folded_root string, verified boolean")
