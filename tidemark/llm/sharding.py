"""Spread rows over shards on a consistent-hash ring with bounded loads.

Every shard owns many points of a ring (its virtual nodes). A row's key hashes to a place on
the ring and belongs to the shard of the next point clockwise. A shard that has reached its
share of the rows is full, and the keys that overflow it go on clockwise to the next shard
with room. Shares differ by one row at most, so balance is guaranteed, and most rows keep
their shard when one is added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.shared import checkpointed, read_table

#: Places on the ring; all keys of one place prefer the same shards in the same order.
PLACES = 8192


def ring_owners(shards: int, points: int = 64) -> list[int]:
    """The shard that owns each place: that of the first virtual node at or after it."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.sha256(f"{shard}:{point}".encode()).digest()
            taken.setdefault(int.from_bytes(digest[:8], "big") % PLACES, shard)
    owners, owner = [0] * PLACES, taken[min(taken)]
    for place in reversed(range(PLACES)):
        owner = taken.get(place, owner)
        owners[place] = owner
    return owners


def bounded_loads(
    counts: dict[int, int], owners: Sequence[int], shards: int
) -> list[tuple[int, int, int, int, int]]:
    """Deal the keys counted at each place to shards, none above its share.

    Returns runs (place, first, last, shard, slot): the keys ranked ``first`` to ``last`` at
    a place fill the shard's slots from ``slot`` on. Each place first fills its own shard;
    what overflows then continues clockwise to the nearest shard with room.
    """
    total = sum(counts.values())
    share = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, runs, overflow = [0] * shards, [], []

    def put(place: int, first: int, rows: int, shard: int) -> int:
        moved = min(rows, share[shard] - used[shard])
        if moved:
            runs.append((place, first, first + moved - 1, shard, used[shard]))
            used[shard] += moved
        return moved

    for place, rows in sorted(counts.items()):
        kept = put(place, 0, rows, owners[place])
        if kept < rows:
            overflow.append((place, kept, rows - kept))
    for place, first, rows in overflow:
        at = place
        while rows:
            at = (at + 1) % PLACES
            moved = put(place, first, rows, owners[at])
            first, rows = first + moved, rows - moved
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to keyed rows.

    Only the number of keys at each of the ring's fixed places reaches the driver. Repeated
    and NULL keys share a place and are ranked by all their columns; equal rows are
    interchangeable. An empty table gives an empty result.
    """
    placed = rows.withColumn("_place", F.pmod(F.xxhash64(key), F.lit(PLACES)).cast("int"))
    order = [F.xxhash64(key, F.lit("rank")), *(F.col(f"`{c}`") for c in rows.columns)]
    ranked = checkpointed(
        placed.withColumn("_rank", F.row_number().over(W.partitionBy("_place").orderBy(*order)) - 1)
    )
    counts = {r["_place"]: r["n"] for r in ranked.groupBy("_place").agg(F.count("*").alias("n")).collect()}
    runs = rows.sparkSession.createDataFrame(
        bounded_loads(counts, ring_owners(shards), shards),
        "_at int, _first long, _last long, _shard int, _slot long",
    )
    fits = (F.col("_place") == F.col("_at")) & F.col("_rank").between(F.col("_first"), F.col("_last"))
    return ranked.join(F.broadcast(runs), fits).select(
        *(F.col(f"`{c}`") for c in rows.columns),
        F.col("_shard").alias("shard"),
        (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Put every document into one of the shards, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return assign_shards(documents, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
