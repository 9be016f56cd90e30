"""Drop lines that repeat across documents, with an index of lines that grows by deliveries.

The index is a set of runs. A run is a table of line digests, each with the number of documents
that hold the line, bucketed and sorted by digest. A new delivery is counted, loses by merge anti
joins the lines that the runs have already settled as repeated, and becomes a run of its own.
Whenever enough runs of one level have gathered, they are merged into one of the next level, so
that a delivery never meets more than a few runs.

Lines are compared without the white space around them and without the case of A to Z.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import read_table, stored
from tidemark.workspace import Workspace, new_workspace

_RUN = re.compile(r"lines_(\d+)_(\d+)")


class LineRuns:
    """Levelled runs of line counts, kept as tables ``lines_FIRST_LAST`` of one schema.

    A table's name says which deliveries it covers. A run inside the range of another one is what
    an interrupted merge left behind and is ignored, and a delivery that is covered already is
    not counted again, so an interrupted load can simply be repeated.
    """

    def __init__(self, ws: Workspace, *, min_docs: int, fan: int = 4):
        self.ws, self.min_docs, self.fan = ws, min_docs, fan

    def ranges(self) -> list[tuple[int, int]]:
        """The deliveries (first, last) that each run covers, in order."""
        names = (row["tableName"] for row in self.ws.spark.sql(f"SHOW TABLES IN {self.ws.schema}").collect())
        found = [tuple(map(int, match.groups())) for match in map(_RUN.fullmatch, names) if match]
        return sorted(a for a in found if not any(b != a and b[0] <= a[0] and a[1] <= b[1] for b in found))

    def _name(self, first: int, last: int) -> str:
        return self.ws.table(f"lines_{first}_{last}")

    def _write(self, counts: DataFrame, first: int, last: int) -> None:
        buckets = int(self.ws.spark.conf.get("spark.sql.shuffle.partitions"))
        counts.write.bucketBy(buckets, "line").sortBy("line").format("parquet").saveAsTable(self._name(first, last))

    def _counts(self, ranges: list[tuple[int, int]]) -> DataFrame:
        """The counts of several runs added up by merge joins: runs in the same buckets need no shuffle."""
        total = F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))
        first, *others = (self.ws.spark.table(self._name(*span)) for span in ranges)
        for run in others:
            first = first.join(run.withColumnRenamed("docs", "more"), "line", "full_outer").select("line", total.alias("docs"))
        return first

    def add(self, lines: DataFrame, delivery: int) -> None:
        """Count a delivery's lines, given as one row (line) for each different line of each document.

        Deliveries are numbered from 0 without gaps.
        """
        ranges = self.ranges()
        awaited = ranges[-1][1] + 1 if ranges else 0
        if delivery < awaited:
            return
        if delivery > awaited:
            raise ValueError(f"delivery {delivery} came before delivery {awaited}")
        fresh = lines.groupBy("line").agg(F.count("*").alias("docs"))
        for span in ranges:
            settled = self.ws.spark.table(self._name(*span)).where(F.col("docs") >= self.min_docs)
            fresh = fresh.join(settled, "line", "left_anti")
        self._write(fresh, delivery, delivery)
        self._merge_full_levels()

    def _merge_full_levels(self) -> None:
        while True:
            levels = defaultdict(list)
            for first, last in self.ranges():
                levels[last - first].append((first, last))
            full = [spans for spans in levels.values() if len(spans) >= self.fan]
            if not full:
                return
            first, last = full[0][0][0], full[0][-1][1]
            self._write(self._counts(full[0]), first, last)
            for span in full[0]:
                self.ws.spark.sql(f"DROP TABLE {self._name(*span)}")

    def repeated(self) -> DataFrame:
        """Digests (line) of the lines that at least ``min_docs`` documents hold."""
        return self._counts(self.ranges()).where(F.col("docs") >= self.min_docs).select("line")


def line_places(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Where each different line of a text stands, by digest; lines below ``min_chars`` are left out."""
    places: dict[bytes, list[int]] = {}
    for at, line in enumerate(text.lower().split(b"\n")):
        # For bytes, lower() and strip() know ASCII letters and ASCII white space only.
        places.setdefault(line.strip(), []).append(at)
    return {
        blake2b(line, digest_size=16).digest(): found
        for line, found in places.items()
        if len(line.decode("utf-8", "replace")) >= min_chars
    }


def _digest_lines(min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, places = [], [], []
            for row, text in enumerate(batch.column(2)):
                found = line_places(text.as_py() or b"", min_chars)
                rows += [row] * len(found)
                lines += found
                places += found.values()
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(lines, pa.binary()), pa.array(places, pa.list_(pa.int32()))],
                ["document", "delivery", "line", "places"],
            )

    return run


def _cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, dropped, kept = [], [], []
        for text, places in zip(batch.column(1), batch.column(2), strict=True):
            lines, gone = (text.as_py() or "").split("\n"), set(places.as_py() or ())
            sizes.append(len(lines))
            dropped.append(len(gone))
            kept.append("\n".join([line for at, line in enumerate(lines) if at not in gone]) if gone else text.as_py() or "")
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
            ["key", "n_lines", "n_dropped", "kept"],
        )


def drop_repeated_lines(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text",
    min_docs: int = 10, min_chars: int = 1, deliveries: int = 4,
) -> DataFrame:
    """Every document without the lines that ``min_docs`` or more documents hold.

    Returns (key, n_lines, n_dropped, kept), ``n_lines`` counting the lines before. The documents
    enter the index in ``deliveries`` parts of about equal size. A line that a document repeats
    counts once for it. Lines shorter than ``min_chars`` code points always stay. A NULL or empty
    text is one empty line. Repeated rows count as documents of their own, a NULL key stays NULL,
    an empty table gives no rows, and other columns are ignored.
    """
    # Rows of one key with different texts are told apart by a hash of the text.
    document = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    texts = documents.select(document.alias("document"), F.col(text).alias("text"))
    key_type = texts.schema["document"].dataType.simpleString()
    delivery = F.pmod(F.xxhash64("document"), F.lit(deliveries)).cast("int")
    lines = stored(
        texts.select("document", delivery.alias("delivery"), F.encode("text", "UTF-8").alias("text")).mapInArrow(
            _digest_lines(min_chars), f"document {key_type}, delivery int, line binary, places array<int>"
        ),
        "lines", "delivery",
    )
    runs = LineRuns(new_workspace(documents.sparkSession, "lines"), min_docs=min_docs)
    for number in range(deliveries):
        runs.add(lines.where(F.col("delivery") == number).select("line"), number)
    # Stored apart, the repeated lines are joined from both sides, which lets Spark split a line that very many documents hold.
    repeated = stored(runs.repeated(), "repeated-lines")
    marks = lines.join(repeated, "line", "left_semi").groupBy("document").agg(F.flatten(F.collect_list("places")).alias("places"))
    cut = texts.join(marks, "document", "left").select(F.col("document.key").alias("key"), "text", "places")
    key_type = cut.schema["key"].dataType.simpleString()
    return cut.mapInArrow(_cut_lines, f"key {key_type}, n_lines long, n_dropped long, kept string").withColumnRenamed("key", key)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the lines that ten or more documents share, and fingerprint what each document keeps."""
    found = drop_repeated_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
