"""Rank documents for query items by the words they share, with exact integer scores.

Each document is reduced to how often it holds the words that the items ask for. Tasks arrange
these vectors in trees: a document's words in order of frequency are its path, so documents that
begin alike share their path. Every subtree knows its greatest count of each word and its
shortest document, which bound the score of all documents in it. An item descends depth first
into the most promising subtrees and skips those that cannot reach its best documents so far.

The items are taken in blocks of bounded size; each block is compared with all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.shared import checkpointed, read_table, stored

#: Different words of all items of a block, each counted once for each item that has it.
BLOCK_WORDS = 200_000
#: Documents that are scored together at the end of a path, and counts that a task's tree holds.
LEAF_DOCS, TREE_COUNTS = 64, 8_000_000

#: Letters and digits of ASCII and everything beyond it make words; only A to Z lose their case.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def count_words(text: str | None) -> Counter[bytes]:
    return Counter((text or "").encode().translate(_WORD_BYTES).split())


@dataclass(frozen=True)
class Corpus:
    """What the scores need to know of all documents: those with a word, and their words."""

    documents: int
    words: int

    def weight(self, holding: int) -> int:
        """The weight of a word that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def length_factor(self, words: int) -> int:
        """How much a document of so many words damps its counts; 100 at average length."""
        return 75 + 25 * words * self.documents // self.words


def damped(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """What each count of a word adds per unit of weight: more with the count, less with the length."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * factors[:, None])


@dataclass
class Query:
    """An item's words, as columns of the tree, and their weights, repeats included."""

    words: np.ndarray
    weights: np.ndarray


class Best:
    """The best (score, document) pairs of one query so far; equal scores prefer the lower id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]


class PathTree:
    """Documents sorted by their paths of words; a node is the range of those that begin alike."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], words: int):
        paths = [tuple(held.tolist()) for held, _ in vectors]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        self.ids = ids[order]
        counts = np.zeros((len(ids), words), np.int32)
        for row, doc in enumerate(order):
            counts[row, vectors[doc][0]] = vectors[doc][1]
        self.parts = damped(counts, factors[order]).astype(np.int32)
        self.nodes, self.children = [(0, len(ids))], [[]]
        self._grow([paths[doc] for doc in order])
        most = np.stack([counts[first:last].max(axis=0) for first, last in self.nodes])
        shortest = np.array([factors[order[first:last]].min() for first, last in self.nodes])
        self.bounds = damped(most, shortest).astype(np.int32)

    def _grow(self, paths: list[tuple[int, ...]]) -> None:
        open_nodes = [(0, 0)]
        while open_nodes:
            node, depth = open_nodes.pop()
            first, last = self.nodes[node]
            if last - first <= LEAF_DOCS or paths[first] == paths[last - 1]:
                continue
            while len(paths[first]) > depth and paths[first][depth] == paths[last - 1][depth]:
                depth += 1  # the whole subtree goes on with this word
            for start, end in self._branches(paths, first, last, depth):
                self.children[node].append(len(self.nodes))
                open_nodes.append((len(self.nodes), depth))
                self.nodes.append((start, end))
                self.children.append([])

    @staticmethod
    def _branches(paths: list[tuple[int, ...]], first: int, last: int, depth: int) -> Iterator[tuple[int, int]]:
        """Where the paths part at ``depth``; small neighbouring branches stay together."""
        heads = [path[depth : depth + 1] for path in paths[first:last]]
        cuts = [first + at for at in range(1, len(heads)) if heads[at] != heads[at - 1]] + [last]
        start, end = first, first
        for cut in cuts:
            if end > start and cut - start > LEAF_DOCS:
                yield start, end
                start = end
            end = cut
        yield start, end

    def search(self, query: Query, best: Best) -> None:
        bounds = self.bounds[:, query.words] @ query.weights
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if bounds[node] < best.least:
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=bounds.__getitem__)
            else:
                rows = slice(*self.nodes[node])
                best.offer(self.parts[rows, query.words] @ query.weights, self.ids[rows])


def _restrict(columns: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reduce texts to their number of words and the counts of those that a block of items has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, words, counts = [], [], []
            for text in batch.column(1):
                held = count_words(text.as_py())
                sizes.append(held.total())
                known = [word for word in held if word in columns]
                words.append([columns[word] for word in known])
                counts.append([held[word] for word in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(words, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["id", "size", "words", "counts"],
            )

    return run


def _search(
    queries: list[Query], corpus: Corpus, ranks: np.ndarray, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put a task's documents into trees and keep the best of all of them for each query."""
    most = max(TREE_COUNTS // max(len(ranks), 1), LEAF_DOCS)

    def vector(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(ranks[words])
        return ranks[words][order], counts[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            for first in range(0, batch.num_rows, most):
                part = batch.slice(first, most)
                ids, sizes = part.column(0).to_numpy(), part.column(1).to_pylist()
                factors = np.array([corpus.length_factor(size) for size in sizes], np.int64)
                vectors = [
                    vector(words.values.to_numpy(), counts.values.to_numpy())
                    for words, counts in zip(part.column(2), part.column(3), strict=True)
                ]
                tree = PathTree(ids, factors, vectors, len(ranks))
                for query, found in zip(queries, best, strict=True):
                    tree.search(query, found)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int64()),
                pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
                pa.array(np.concatenate([b.scores for b in best]), pa.int64()),
            ],
            ["item", "id", "score"],
        )

    return run


def _search_block(documents: DataFrame, items: list[Counter[bytes]], k: int) -> DataFrame:
    """The best documents (item, id, score, rank) for each of a block's items."""
    columns = {word: at for at, word in enumerate(sorted(set().union(*items)))}
    vectors = stored(documents.mapInArrow(_restrict(columns), "id long, size long, words array<int>, counts array<int>"), "words")
    totals = vectors.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    corpus = Corpus(totals[0], totals[1] or 1)
    holding = np.zeros(len(columns), np.int64)
    for row in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[row["word"]] = row["count"]
    ranks = np.empty(len(columns), np.int64)
    ranks[np.argsort(-holding, kind="stable")] = np.arange(len(columns))
    queries = []
    for item in items:
        at = np.array([columns[word] for word in item], np.int64)
        weights = np.array([n * corpus.weight(int(holding[columns[word]])) for word, n in item.items()], np.int64)
        queries.append(Query(ranks[at], weights))
    found = vectors.mapInArrow(_search(queries, corpus, ranks, k), "item long, id long, score long")
    order = W.partitionBy("item").orderBy(F.desc("score"), "id")
    return checkpointed(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = [count_words(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([list(c) for c in held], pa.list_(pa.binary())), pa.array([list(c.values()) for c in held], pa.list_(pa.int32()))],
            ["item_id", "words", "counts"],
        )


def search(
    documents: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", k: int = 20,
) -> DataFrame:
    """The ``k`` best documents of each item: (item_key, rank, key, score), best first.

    A document's score sums the weights of the item's words, repeats included, each damped by
    how often the document holds the word and how long the document is. Documents without a
    word of the item are left out. ``key`` is an integer; equal scores are ranked by it, NULL
    first. Repeated rows are ranked each, and repeated items are answered each. NULL and empty
    texts match nothing, an empty table gives no rows, and other columns are ignored.
    """
    lowest = F.lit(-(2**63)).cast("long")
    texts = documents.select(F.coalesce(F.col(key).cast("long"), lowest).alias("id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text"))
    item_type, id_type = asked.schema["item_id"].dataType, documents.schema[key].dataType
    asked = asked.mapInArrow(_item_words, f"item_id {item_type.simpleString()}, words array<binary>, counts array<int>")
    asked = checkpointed(asked.where(F.size("words") > 0))
    blocks = math.ceil((asked.agg(F.sum(F.size("words"))).first()[0] or 0) / BLOCK_WORDS)
    spark = documents.sparkSession
    answers = spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).collect()
        if rows:
            found = _search_block(texts, [Counter(dict(zip(map(bytes, row["words"]), row["counts"]))) for row in rows], k)
            names = spark.createDataFrame([(at, row["item_id"]) for at, row in enumerate(rows)], f"item long, item_id {item_type.simpleString()}")
            answers = answers.unionByName(found.join(F.broadcast(names), "item").drop("item"))
    return answers.select(
        F.col("item_id").alias(item_key), "rank", F.nullif("id", lowest).cast(id_type).alias(key), "score"
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
