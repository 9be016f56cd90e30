"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves. The leaves of a series (such as one language) are joined in order into one
digest, and the series' digests into the root. Every parent keeps a copy of its SHA-256 state from
before each child. To see what a changed row does to the root, its parent resumes from the state
before that row and hashes only the new digest and the siblings to its right, and so on upwards.

Subtrees of a few thousand leaves are built in one task each. Their tops are the leaves of the
next round, so four rounds are enough for 10 ** 14 rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.shared import checkpointed, stored

#: Children of a parent.
ARITY = 2


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row as hex text: each value after its length in bytes, a dash for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Subtree:
    """Neighbouring nodes joined upwards by at least ``levels``, with the hash states of all parents."""

    def __init__(self, nodes: list[str], levels: int):
        self.levels, self.states = [nodes], []
        while len(self.levels[-1]) > 1 or len(self.states) < levels:
            below, parents, states = self.levels[-1], [], []
            for first in range(0, len(below), ARITY):
                state = sha256()
                for child in below[first : first + ARITY]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.states.append(states)
            self.levels.append(parents)

    def siblings(self, at: int) -> tuple[list[str], list[str]]:
        """Digests before and after node ``at`` and each of its ancestors, level by level."""
        before, after = [], []
        for nodes in self.levels[:-1]:
            first = at - at % ARITY
            before.append("".join(nodes[first:at]))
            after.append("".join(nodes[at + 1 : first + ARITY]))
            at //= ARITY
        return before, after

    def fold(self, at: int, digest: str) -> str:
        """The subtree's top if node ``at`` had this digest."""
        for nodes, states in zip(self.levels, self.states):
            state = states[at].copy()
            state.update("".join([digest, *nodes[at + 1 : at - at % ARITY + ARITY]]).encode())
            digest, at = state.hexdigest(), at // ARITY
        return digest


def placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place`` (from 0) within the row's ``series``, in order, and ``nodes``, the size of the series.

    Rows are sorted in ranges. Only the number of rows that each range holds of each series is
    summed up, so a series may be of any size.
    """
    ranged = rows.repartitionByRange("series", *order).sortWithinPartitions("series", *order)
    ranged = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "leaves").withColumn("_range", F.shiftright("_at", 33))
    held = ranged.groupBy("series", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_held"))
    series = W.partitionBy("series")
    sums = held.select(
        "series", "_range", "_first",
        (F.sum("_held").over(series.orderBy("_range")) - F.col("_held")).alias("_before"),
        F.sum("_held").over(series).alias("nodes"),
    )
    return ranged.join(sums, ["series", "_range"]).select(
        *rows.columns, (F.col("_before") + F.col("_at") - F.col("_first")).alias("place"), "nodes"
    )


def subtree_place(levels: int) -> Column:
    """The place, among all subtrees of so many levels, of the one that holds a node."""
    return F.floor(F.col("place") / ARITY**levels).alias("subtree")


def _subtree(table: pa.Table, levels: int) -> tuple[pa.Table, Subtree]:
    """A subtree and its nodes in order. One that stands alone in its series ends with its own top."""
    table = table.sort_by("place")
    alone = table.column("nodes")[0].as_py() <= ARITY**levels
    return table, Subtree(table.column("digest").to_pylist(), 0 if alone else levels)


_TOP = "series string, place long, nodes long, digest string"


def _tops(levels: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table, tree = _subtree(table, levels)
        first, span = table.slice(0, 1).to_pylist()[0], ARITY**levels
        return pa.table({
            "series": pa.array([first["series"]], pa.string()), "place": [first["place"] // span],
            "nodes": [-(-first["nodes"] // span)], "digest": tree.levels[-1],
        })

    return run


def joined_upwards(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The tops of the subtrees of ``nodes``, then those of the tops, and so on up to one digest a series."""
    rounds, most = [], nodes.agg(F.max("nodes")).first()[0] or 0
    while most > 1 or not rounds:
        nodes = checkpointed(nodes.groupBy("series", subtree_place(levels)).applyInArrow(_tops(levels), _TOP))
        most = -(-most // ARITY**levels)
        rounds.append(nodes)
    return rounds


_PATH = "series string, place long, before array<string>, after array<string>"


def _paths(levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(table: pa.Table, above: pa.Table) -> pa.Table:
        table, tree = _subtree(table, levels)
        up = above.to_pylist()[0]
        around = [tree.siblings(at) for at in range(table.num_rows)]
        return pa.table({
            "series": table.column("series"), "place": table.column("place"),
            "before": pa.array([before + up["before"] for before, _ in around], pa.list_(pa.string())),
            "after": pa.array([after + up["after"] for _, after in around], pa.list_(pa.string())),
        })

    return run


def paths_to_top(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The siblings on the way up from each node of the first round, given those above the last one."""
    for nodes in reversed(rounds[:-1]):
        subtrees = nodes.groupBy("series", subtree_place(levels))
        above = checkpointed(subtrees.cogroup(above.groupBy("series", "place")).applyInArrow(_paths(levels), _PATH))
    return above


def _proofs(root: str, levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(table: pa.Table, above: pa.Table) -> pa.Table:
        table, tree = _subtree(table, levels)
        up, size = above.to_pylist()[0], table.num_rows
        states = [sha256(before.encode()) for before in up["before"]]
        proofs, folded = [], []
        for at, digest in enumerate(table.column("received").to_pylist()):
            before, after = tree.siblings(at)
            pairs = zip(before + up["before"], after + up["after"], strict=True)
            proofs.append(sha256("".join(map("".join, pairs)).encode()).hexdigest())
            digest = tree.fold(at, digest)
            for resumed, right in zip(states, up["after"], strict=True):
                state = resumed.copy()
                state.update((digest + right).encode())
                digest = state.hexdigest()
            folded.append(digest)
        return pa.table({
            "key": table.column("key"), "leaf": table.column("digest"), "subroot": [up["subroot"]] * size, "root": [root] * size,
            "proof_sha256": proofs, "folded_root": folded, "verified": [digest == root for digest in folded],
        })

    return run


_PROOF = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def verify_rows(
    rows: DataFrame, fields: Sequence[str], *, series: str, order: str,
    received: dict[str, str] | None = None, levels: int = 12,
) -> DataFrame:
    """Build the manifest of a table and fold every row, as received, up to the root.

    ``fields`` are the columns that a row's digest covers, ``series`` the column whose values
    have a tree of their own, NULL first, and ``order`` that of the leaves. ``received`` names, for
    some fields, the column with the value that arrived. Returns one row (order, leaf, subroot,
    root, proof_sha256, folded_root, verified) per row; ``verified`` says that the received row
    leads to the root. A task builds subtrees of ``levels`` levels. Rows that are equal in ``order`` are ordered by digest, repeated rows are
    leaves of their own, an empty table gives no rows, and other columns are ignored.
    """
    received = received or {}
    changed = [~F.col(field).eqNullSafe(F.col(other)) for field, other in received.items()]
    leaf = row_digest([F.col(field) for field in fields])
    arrived = F.when(F.greatest(F.lit(False), F.lit(False), *changed), row_digest([F.col(received.get(field, field)) for field in fields]))
    leaves = rows.select(
        F.concat(F.lit(" "), F.col(series).cast("string")).alias("series"), F.col(order).alias("key"),
        leaf.alias("digest"), arrived.alias("received"),
    ).fillna({"series": ""})
    leaves = placed(leaves.withColumn("received", F.coalesce("received", "digest")), ["key", "digest"])
    key_type = leaves.schema["key"].dataType.simpleString()

    rounds = joined_upwards(leaves, levels)
    subroots = rounds[-1].select(F.col("series").alias("name"), "digest", F.lit("").alias("series"))
    subroots = checkpointed(placed(subroots, ["name"]))
    upper = [subroots, *joined_upwards(subroots, levels)]
    root = (upper[-1].first() or {"digest": ""})["digest"]
    none = F.array().cast("array<string>")
    over = paths_to_top(upper, upper[-1].select("series", "place", none.alias("before"), none.alias("after")), levels)
    over = over.join(subroots.select("place", "name", F.col("digest").alias("subroot")), "place")
    over = over.select(F.col("name").alias("series"), F.lit(0).cast("long").alias("place"), "before", "after", "subroot")
    paths = paths_to_top(rounds, over.drop("subroot"), levels).join(over.select("series", "subroot"), "series")
    return (
        leaves.groupBy("series", subtree_place(levels))
        .cogroup(paths.groupBy("series", "place"))
        .applyInArrow(_proofs(root, levels), f"key {key_type}, {_PROOF}")
        .withColumnRenamed("key", order)
    )
