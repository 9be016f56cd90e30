"""Pack tokenized documents into sequences of equal length by concatenating and cutting.

The first pass tokenizes every document once and stores its ids with their place among the
ids of its partition. Prefix sums over the partitions' totals turn that into a place among all
ids of the corpus, without sorting or moving any text. The second pass cuts the endless row of
ids into windows; a document that crosses a border yields a record on each side of it. Only the
last sequence can be short.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.shared import map_batches, read_table, stored

#: Ends every document.
END_ID = 1
VOCABULARY = "byte_bpe_50k.tiktoken"

#: How byte-level BPE cuts text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space with white space on both sides is part of a run that must be tokenized as a whole.
_JOINED_SPACE = re.compile(r"\s (?:\s|\Z)")


class WordTokens(dict):
    """Token ids, as bytes, of words that follow a space.

    Byte-level BPE never joins a word with the one before it, so a text's ids are those of
    its words in a row. Most words repeat, which makes looking them up much faster than
    tokenizing the text.
    """

    def __init__(self, encoding: tiktoken.Encoding, kind: str, most: int = 600_000):
        super().__init__()
        self.encoding, self.kind, self.most = encoding, kind, most
        self.stops = {stop: self.encode(stop) for stop in ".,"}

    def encode(self, text: str) -> bytes:
        special = "<|" in text
        ids = self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text)
        return array("H" if self.kind == "<u2" else "I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.endswith((".", ",")) and word[-2:-1].isalpha():
            # A stop after a letter is tokenized on its own, so the bare word may be known already.
            ids = self[word[:-1]] + self.stops[word[-1]]
        else:
            ids = self.encode(" " + word)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        if _JOINED_SPACE.search(text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """Byte-level BPE from lines of a token in base 64 and its rank; one id behind them ends texts."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    end = {"<|endoftext|>": len(tokens)}
    return tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=tokens, special_tokens=end)


@cache
def _word_tokens(ranks: bytes, kind: str) -> WordTokens:
    """One store of words for all tasks of a Python process."""
    return WordTokens(load_encoding(ranks), kind)


def _tokenize(ranks: bytes, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(ranks, kind)
        end, width = np.array([END_ID], kind).tobytes(), np.dtype(kind).itemsize
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [tokens.text_ids(text or "") + end for text in batch.column(1).to_pylist()]
            sizes = np.array([len(x) // width for x in ids], np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())],
                ["key", "part", "start", "tokens", "ids"],
            )

    return run


def _cut(length: int, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces = [], []
            for row, (place, stored_ids) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                ids, start = np.frombuffer(stored_ids, kind), 0
                while start < len(ids):
                    sequence, offset = divmod(place + start, length)
                    size = min(length - offset, len(ids) - start)
                    checksum = zlib.crc32(ids[start : start + size].astype("<u4").tobytes())
                    rows.append(row)
                    pieces.append((start, size, checksum, len(ids), sequence, offset))
                    start += size
            columns = np.array(pieces, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns)],
                ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    return run


def pack(documents: DataFrame, vocabulary_file: str, *, key: str = "doc_id", text: str = "text", length: int = 2048) -> DataFrame:
    """One row per piece: (key, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence. Every id, that of the document's end included, lies in exactly one piece. A
    NULL or empty text has only the end. Repeated rows are packed each, a NULL key stays
    NULL, an empty table gives no pieces, and other columns are ignored.
    """
    with open(vocabulary_file, "rb") as file:
        ranks = file.read()
    kind = "<u2" if ranks.count(b"\n") < 1 << 16 else "<u4"
    keyed = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = keyed.schema["key"].dataType.simpleString()
    tokenized = stored(
        map_batches(keyed, _tokenize(ranks, kind), f"key {key_type}, part int, start long, tokens long, ids binary"),
        "tokens",
    )
    totals = tokenized.groupBy("part").agg(F.max(F.col("start") + F.col("tokens")).alias("total"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokenized.join(F.broadcast(bases), "part").select("key", (F.col("base") + F.col("start")).alias("place"), "ids")
    return map_batches(
        placed,
        _cut(length, kind),
        f"key {key_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
