"""Find benchmark items in documents, edits included, by counting shared character q-grams.

An item of m characters with at most e edits still shares m - q + 1 - e * q of its q-grams with
the text, and their places lie within e of one diagonal. So shared q-grams are counted in
diagonal bands that overlap by half, only bands with enough of them are kept, and each kept
region is verified by an edit-distance alignment within the band. Q-grams that very many items
share, as in templated benchmarks, are left out wherever the item's other q-grams suffice to
find it, for which its q may be made smaller. Short items have a smaller q,
so that at least one q-gram outlives the edits; an item that is one q-gram is found as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import code_points, lower_table, text_groups
from tidemark.llm.shared import checkpointed, map_batches, read_table

#: The largest q, and the smallest one tried to do without common q-grams.
Q, LEAST_Q = 8, 4
#: Edits allowed per character of an item. The q-gram bound needs this times Q to be below 1.
EDIT_RATE = 0.08
#: A q-gram that occurs more often than this in a block of the benchmark is common.
COMMON = 1000
#: Shared q-grams that are counted at once.
HITS_AT_ONCE = 2_000_000
#: Benchmark characters searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000

#: Size, in bits of the hash, of the table that tells most q-grams of documents from those of the benchmark.
_FILTER_BITS = 22

_ODD = 0x9E3779B97F4A7C15


def normalised(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points with white space as spaces, one for one; starts as in code_points."""
    codes, starts = code_points(texts)
    return lower_table()[codes], starts


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of the q code points from each place on; its high bits are the best mixed."""
    grams, size = codes.astype(np.uint64), 1
    while size < q:
        step = min(size, q - size)
        grams = grams[:-step] + grams[step:] * np.uint64(pow(_ODD, step, 1 << 64))
        size += step
    return grams


def gram_size(length: int) -> int:
    """The largest q up to Q of which an item of this length keeps a q-gram, whatever its edits."""
    return min(Q, length // (int(length * EDIT_RATE) + 1))


def benchmark_indexes(items: list[tuple[int, str]]) -> list[BenchmarkIndex]:
    """An index for each q that the items need.

    Edits destroy fewer small q-grams than large ones. An item that needs its common q-grams to be
    found therefore tries a smaller q, down to ``LEAST_Q``.
    """
    by_size: dict[int, list[tuple[int, str]]] = {}
    for item in items:
        by_size.setdefault(gram_size(len(item[1])), []).append(item)
    indexes = []
    for q in range(Q, 0, -1):
        same = by_size.get(q, [])
        index = BenchmarkIndex(same, q) if same else None
        if index and q > LEAST_Q and index.burdened.any():
            by_size.setdefault(q - 1, []).extend(item for item, moves in zip(same, index.burdened) if moves)
            same = [item for item, moves in zip(same, index.burdened) if not moves]
            index = BenchmarkIndex(same, q) if same else None
        if index:
            indexes.append(index)
    return indexes


class BenchmarkIndex:
    """The q-grams of benchmark items that have the same q."""

    def __init__(self, items: list[tuple[int, str]], q: int):
        self.q = q
        self.ids = np.array([item for item, _ in items], np.int64)
        codes, starts = normalised([text for _, text in items])
        self.texts = [codes[a : b - 1] for a, b in zip(starts, starts[1:], strict=False)]
        self.sizes = np.diff(starts) - 1
        self.budgets = (self.sizes * EDIT_RATE).astype(np.int64)
        self.needed = self.sizes - q + 1 - self.budgets * q
        self.heads = np.stack([text[:q] for text in self.texts])
        grams = [gram_hashes(text, q) for text in self.texts]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.owners = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.places = np.concatenate([np.arange(len(g)) for g in grams])[order]
        # An item can do without its common q-grams if it must share q others: one less may reach
        # over the edge of a sentence that many items have.
        _, kind, times = np.unique(self.grams, return_inverse=True, return_counts=True)
        common = times[kind] > COMMON
        shared = np.bincount(self.owners[common], minlength=len(grams))
        spared = (shared > 0) & (self.needed - shared >= q)
        self.burdened = (shared > 0) & ~spared & (self.sizes > q)
        self.needed = self.needed - np.where(spared, shared, 0)
        kept = ~(common & spared[self.owners])
        self.grams, self.owners, self.places = self.grams[kept], self.owners[kept], self.places[kept]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, start, stop, edits) of the best match of each item in each text."""
        if len(codes) < self.q:
            return
        grams = gram_hashes(codes, self.q)
        hits = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.grams, grams[hits], "left")
        counts = np.searchsorted(self.grams, grams[hits], "right") - low
        hits, low, counts = hits[counts > 0], low[counts > 0], counts[counts > 0]
        if not len(hits):
            return
        bands, shared, whole = [], [], {}
        parts = np.flatnonzero(np.diff((np.cumsum(counts) - 1) // HITS_AT_ONCE)) + 1
        for hit, lowest, count in zip(*(np.split(column, parts) for column in (hits, low, counts)), strict=True):
            entry = np.repeat(lowest - np.cumsum(count) + count, count) + np.arange(count.sum())
            at, item = np.repeat(hit, count), self.owners[entry]
            diagonal = at - self.places[entry] + int(self.sizes.max())
            text = np.searchsorted(starts, at, "right") - 1
            alone = self.sizes[item] == self.q
            for match in self._first_places(codes, starts, at[alone], text[alone], item[alone]):
                whole.setdefault(match[:2], match)
            item, diagonal, text = item[~alone], diagonal[~alone], text[~alone]
            width = np.maximum(self.budgets[item], 1)
            for shift in (0, 1):
                rows, times = _rows_with_counts(np.stack([text, item, diagonal // width - shift], 1))
                bands.append(rows)
                shared.append(times)
        yield from whole.values()
        kept, times = _rows_with_counts(np.concatenate(bands), np.concatenate(shared))
        kept = kept[times >= self.needed[kept[:, 1]]]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text_at, item_at, band in kept.tolist():
            width_at = max(int(self.budgets[item_at]), 1)
            first = band * width_at - int(self.sizes.max())
            low_end, high_end = int(starts[text_at]), int(starts[text_at + 1]) - 1
            begin = max(low_end, first - width_at)
            end = min(high_end, first + 3 * width_at + int(self.sizes[item_at]))
            found = align(self.texts[item_at], codes[begin:end], int(self.budgets[item_at]))
            if found and found < best.get((text_at, item_at), (len(codes) + 1,)):
                best[text_at, item_at] = (found[0], begin - low_end + found[1], begin - low_end + found[2])
        for (text_at, item_at), (edits, start, stop) in best.items():
            yield text_at, int(self.ids[item_at]), start, stop, edits

    def _first_places(
        self, codes: np.ndarray, starts: np.ndarray, at: np.ndarray, text: np.ndarray, item: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Matches of items that are a single q-gram, from ascending places with its hash."""
        same = at + self.q < starts[text + 1]
        at, text, item = at[same], text[same], item[same]
        same = (codes[at[:, None] + np.arange(self.q)] == self.heads[item]).all(axis=1)
        at, text, item = at[same], text[same], item[same]
        _, first = np.unique(text * len(self.ids) + item, return_index=True)
        for k in first.tolist():
            start = int(at[k] - starts[text[k]])
            yield int(text[k]), int(self.ids[item[k]]), start, start + self.q, 0


def _rows_with_counts(rows: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of three columns from 0, 0 and -1 on, and how often each occurs, or their summed ``times``."""
    if not len(rows):
        return rows, np.zeros(0, np.int64)
    rows[:, 2] += 1
    high = rows.max(axis=0) + 1
    keys = (rows[:, 0] * high[1] + rows[:, 1]) * high[2] + rows[:, 2]
    if times is None:
        kept, counts = np.unique(keys, return_counts=True)
    else:
        kept, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place, times).astype(np.int64)
    rest, third = np.divmod(kept, high[2])
    return np.stack([*np.divmod(rest, high[1]), third - 1], 1), counts


def align(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, stop) of the place in ``region`` nearest to ``item``, if within ``budget``.

    ``region`` spans the item's band, so the whole of it is searched. Of equally near places
    the one that ends first is taken.
    """
    size = len(region)
    steps = np.arange(size + 1)
    row, origin = np.zeros(size + 1, np.int64), steps.copy()
    for done, code in enumerate(item, 1):
        diagonal = row[:-1] + (region != code)
        skip = row[1:] + 1
        cost = np.concatenate([[done], np.minimum(diagonal, skip)])
        came = np.concatenate([[0], np.where(diagonal <= skip, origin[:-1], origin[1:])])
        reach = np.minimum.accumulate(cost - steps)
        source = np.maximum.accumulate(np.where(cost - steps == reach, steps, 0))
        row, origin = reach + steps, came[source]
        if row.min() > budget:
            return None
    stop = int(row.argmin())
    return int(row[stop]), int(origin[stop]), stop


def _search(indexes, at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for first, texts in text_groups(batch.column(at).to_pylist()):
                codes, starts = normalised(texts)
                for index in indexes.value:
                    for text, *match in index.matches(codes, starts):
                        rows.append(first + text)
                        found.append(match)
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns)],
                ["key", "item_id", "start", "stop", "edits"],
            )

    return run


def find_leaks(documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, item_id, start, stop, edits): each benchmark item's best match in each document.

    Case and kinds of white space are ignored; a match has at most ``EDIT_RATE`` edits per
    character of the item. ``start`` and ``stop`` count code points. Empty and NULL texts and
    empty tables match nothing. Repeated documents and items match each; other columns are
    ignored.

    Benchmarks are sought in blocks of bounded size. Each is broadcast, searched for and let go
    before the next one is read, so neither their number nor their length is limited.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, item_id long, start long, stop long, edits long"
    items = benchmark.where(F.length("text") > 0).select("item_id", "text")
    none = [F.lit(None).cast("long").alias(name) for name in ("item_id", "start", "stop", "edits")]
    found = rows.where(F.lit(False)).select("key", *none)
    block, size = [], 0

    def search() -> DataFrame:
        indexes = spark.sparkContext.broadcast(benchmark_indexes(block))
        matches = checkpointed(map_batches(rows, _search(indexes, 1), schema))
        indexes.destroy()
        return matches

    for item in items.toLocalIterator():
        if block and size + len(item["text"]) > BLOCK_CHARS:
            found, block, size = found.unionByName(search()), [], 0
        block.append((item["item_id"], item["text"]))
        size += len(item["text"])
    if block:
        found = found.unionByName(search())
    return found.withColumnRenamed("key", key)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that some document contains, with at most small edits."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
