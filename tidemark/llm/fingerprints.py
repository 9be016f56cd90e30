"""Fingerprint documents with invertible Bloom lookup sketches and compare versions.

A text is the set of its paragraphs' digests: lines, cut into blocks of words where long. Each
digest is XOR-ed into three cells of a small table, and that table is the fingerprint. The XOR
of two fingerprints holds only the digests that differ. Peeling recovers them: a cell left
with one digest reveals it, and removing that digest from its other cells reveals more. If
peeling gets stuck, the difference was too large for the table; then the digests are dealt to
many tables by hash, each of which has few to recover, and so on until all succeed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import checkpointed

#: Each digest lies in one cell of each of the three rows of a table.
ROWS, WIDTH = 3, 16
_CELLS = ROWS * WIDTH
_CHECK = 24

#: Digests that a table of a retry holds on average, well below what it can recover.
_LOAD = 10


def paragraph_digests(text: Column, *, block_words: int = 32) -> Column:
    """Distinct 64-bit digests of a text's lines, long lines cut into blocks of words.

    The low bits of a digest check the others, so that a mixture of digests in one cell is
    not taken for a digest. A NULL or empty text has one digest, that of an empty line.
    """
    block = rf"(?:[^ \n]*+ ){{{block_words}}}|[^\n]*+\n?"
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(block), F.lit(0))
    found = F.filter(F.array_distinct(found), lambda piece: piece != "")
    pieces = _with_value(found, lambda f: F.when(F.size(f) > 0, f).otherwise(F.array(F.lit(""))))
    high = F.transform(pieces, lambda piece: F.shiftleft(F.xxhash64(piece), _CHECK))
    return F.array_distinct(F.transform(high, _checked))


def _checked(high: Column) -> Column:
    return high.bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit((1 << _CHECK) - 1)))


def _cell(digest: Column, row: int) -> Column:
    """Which cell of a table's row a digest lies in, counted over the whole table."""
    bits = F.shiftrightunsigned(digest, _CHECK + 13 * row).bitwiseAND(F.lit(8191))
    return (bits % WIDTH + row * WIDTH).cast("int")


def sketch_tables(digests: DataFrame, keys: list[str], digest: str = "digest") -> DataFrame:
    """(keys, cells): one table per group of digest rows, combined before any shuffle."""
    placed = digests.withColumns({f"_row{row}": _cell(F.col(digest), row) for row in range(ROWS)})
    cells = [
        F.bit_xor(F.when(F.col(f"_row{cell // WIDTH}") == cell, F.col(digest)).otherwise(F.lit(0).cast("long")))
        for cell in range(_CELLS)
    ]
    named = [c.alias(f"_cell{i}") for i, c in enumerate(cells)]
    return placed.groupBy(*keys).agg(*named).select(
        *keys, F.array(*(F.col(f"_cell{i}") for i in range(_CELLS))).alias("cells")
    )


def difference(left: Column, right: Column) -> Column:
    """The table that holds only the digests in one of two tables."""
    return F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))


def peel(cells: Column, *, passes: int = 12) -> Column:
    """Struct (cells, found): what is left after peeling, and the recovered digests.

    The difference was recovered in full if no cell is left other than 0.
    """

    def alone(cell: Column, at: Column) -> Column:
        high = F.shiftleft(F.shiftrightunsigned(cell, _CHECK), _CHECK)
        lies = F.lit(False)
        for row in range(ROWS):
            lies = lies | (_cell(cell, row) == at)
        return F.when((cell != 0) & (_checked(high) == cell) & lies, cell)

    def without(pure: Column) -> Callable[[Column, Column], Column]:
        def remaining(cell: Column, at: Column) -> Column:
            def remove(value: Column, digest: Column) -> Column:
                lies = F.when(at < WIDTH, _cell(digest, 0)).when(at < 2 * WIDTH, _cell(digest, 1))
                return F.when(lies.otherwise(_cell(digest, 2)) == at, value.bitwiseXOR(digest)).otherwise(value)

            return F.aggregate(pure, cell, remove)

        return remaining

    def one_pass(state: Column, _: Column) -> Column:
        pure = F.array_distinct(F.array_compact(F.transform(state["cells"], alone)))
        after = _with_value(
            pure,
            lambda pure: F.struct(
                F.transform(state["cells"], without(pure)).alias("cells"),
                F.concat(state["found"], pure).alias("found"),
                (F.size(pure) > 0).alias("going"),
            ),
        )
        return F.when(state["going"], after).otherwise(state)

    start = F.struct(
        cells.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(True).alias("going")
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(passes)), start, one_pass)


def _with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _emptied(cells: Column) -> Column:
    return ~F.exists(cells, lambda cell: cell != 0)


def fingerprint_text(cells: Column) -> Column:
    """A table as text: 16 hexadecimal digits for each cell."""
    return F.array_join(F.transform(cells, lambda cell: F.lpad(F.lower(F.hex(cell)), 16, "0")), "")


def count_differences(pairs: DataFrame, digests: DataFrame) -> DataFrame:
    """(pair, held, differing): how many digests a pair of texts has, and how many of them differ.

    ``pairs`` has (pair, cells, held): a pair's id, the difference of its fingerprints, and how
    many digests both texts have. ``digests`` has (pair, digest): both texts' digests, read
    only for pairs that need larger tables. A digest of both texts cancels out there as well.
    """

    def recover(tables: DataFrame, keys: list[str]) -> DataFrame:
        state = tables.withColumn("peeled", peel(F.col("cells")))
        found = F.size(F.array_distinct("peeled.found")).cast("long")
        return checkpointed(state.select(*keys, F.when(_emptied(F.col("peeled.cells")), found).alias("differing")))

    peeled = recover(pairs, ["pair", "held"])
    counted = peeled.select("pair", "held", F.coalesce("differing", F.lit(0)).alias("differing"))
    stuck = peeled.where("differing IS NULL").select("pair", "held")
    rows = digests.join(stuck, "pair").withColumn("tables", F.ceil(F.col("held") / _LOAD) + 1)
    rows = rows.select("pair", F.pmod(F.xxhash64("digest", F.lit(0)), F.col("tables")).alias("part"), "digest")
    attempt = 0
    while True:
        retried = recover(sketch_tables(rows, ["pair", "part"]), ["pair", "part"])
        part = retried.where("differing IS NOT NULL").select("pair", F.lit(0).alias("held"), "differing")
        counted = counted.unionByName(part)
        left = retried.where("differing IS NULL").select("pair", "part")
        if left.isEmpty():
            return counted.groupBy("pair").agg(F.sum("held").alias("held"), F.sum("differing").alias("differing"))
        # A stuck table held few digests: dealt to 64 tables, they hardly ever get stuck again.
        attempt += 1
        again = F.xxhash64("part", F.pmod(F.xxhash64("digest", F.lit(attempt)), F.lit(64)), F.lit(attempt))
        rows = checkpointed(rows.join(left, ["pair", "part"], "left_semi").select("pair", again.alias("part"), "digest"))


def likeness(sizes: Column, differing: Column) -> Column:
    """Jaccard likeness of two sets from the sum of their sizes and how many elements differ."""
    return (sizes - differing) / (sizes + differing)


def compare_versions(versions: DataFrame, following: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Fingerprint two versions of each document; compare the first with the second and with the next document.

    ``versions`` has (doc_id, text, edited), ``following`` (doc_id, next_id), where ids are unique.
    Returns doc_id, the ``keep`` columns of ``versions``, fingerprint, edited_fingerprint, near_edited
    and near_next, both the Jaccard likeness of the texts' paragraphs. A NULL text counts as empty,
    rows without an id are left out, and empty tables give an empty result.
    """
    digested = checkpointed(
        versions.select(
            "doc_id",
            F.struct("doc_id", *keep).alias("kept"),
            paragraph_digests(F.col("text")).alias("own"),
            paragraph_digests(F.col("edited")).alias("edited"),
        )
    )
    sides = F.explode(F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("digests")) for side in ("own", "edited"))))
    rows = digested.select("doc_id", sides.alias("s")).select("doc_id", "s.side", F.explode("s.digests").alias("digest"))
    cells = sketch_tables(rows, ["doc_id", "side"]).groupBy("doc_id").agg(
        *(F.max(F.when(F.col("side") == side, F.col("cells"))).alias(side) for side in ("own", "edited"))
    )
    about = digested.select("doc_id", "kept", F.size("own").alias("n_own"), F.size("edited").alias("n_edited"))
    tables = checkpointed(about.join(cells, "doc_id").join(following, "doc_id"))
    after = tables.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"), F.col("n_own").alias("n_next"))

    # A pair is named by its document's id and whether it compares with the edited text (0) or the next one (1).
    def pair(owner: str, kind: int) -> Column:
        return F.struct(F.col(owner).alias("doc_id"), F.lit(kind).alias("kind"))

    def compared(both: DataFrame, kind: int, other: str, size: str) -> DataFrame:
        held = F.col("n_own") + F.col(size)
        return both.select(pair("doc_id", kind).alias("pair"), difference(F.col("own"), F.col(other)).alias("cells"), held.alias("held"))

    neighbours = tables.select("doc_id", "next_id", "own", "n_own").join(after, "next_id")
    pairs = compared(tables, 0, "edited", "n_edited").unionByName(compared(neighbours, 1, "next", "n_next"))
    before = following.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"))
    uses = F.when(F.col("side") == "own", F.array(pair("doc_id", 0), pair("doc_id", 1), pair("before", 1))).otherwise(
        F.array(pair("doc_id", 0))
    )
    digests = rows.join(before, "doc_id").select(F.explode(uses).alias("pair"), "digest")
    near = likeness(F.col("held"), F.col("differing"))
    scores = count_differences(pairs, digests).groupBy("pair.doc_id").agg(
        F.max(F.when(F.col("pair.kind") == 0, near)).alias("near_edited"),
        F.max(F.when(F.col("pair.kind") == 1, near)).alias("near_next"),
    )
    return tables.join(scores, "doc_id").select(
        "kept.*",
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("edited")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
