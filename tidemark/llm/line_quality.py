"""Score documents by the quality of their lines, judged by a conditional random field.

A linear chain labels every line good or bad from features of the line and of the lines next to
it. Forward-backward gives each line's probability of being good; weighted by the lines' lengths
these make up the document's share of good text, which a logistic curve turns into a score.

Only documents carry labels. All lines of a good document are taken as good. Lines of a bad
document start out as bad; after a first fit, those that the chain finds good become good, and
the chain is fitted again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import code_points, letter_table, lower_table, text_groups, word_hashes
from tidemark.llm.language import held_out
from tidemark.llm.shared import read_table

#: Groups of characters whose share of a line is a feature.
_MARKS = ("!", "|", "#$%&*", ".,", "0123456789", " ", "<>{}[]=/\\_", "?;:\"'()-")

#: Lines that a fit holds at most. Each document of the sample may give an equal part of them.
MOST_FIT_LINES = 8_000_000

#: A document with more lines than its part gives so many runs of lines, spread over all of it.
FIT_RUNS = 20


@dataclass(frozen=True)
class QualityModel:
    """Weights of the line features, log potentials of label pairs, and the score's curve."""

    weights: np.ndarray
    pairs: np.ndarray
    curve: tuple[float, float]


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, the lines' lengths, and how many lines each text has."""
    codes, starts = code_points(texts)
    breaks = codes == 10
    breaks[starts[1:] - 1] = True
    stops = np.flatnonzero(breaks)
    begins = np.concatenate([[0], stops[:-1] + 1])
    lines = np.diff(np.concatenate([[0], np.searchsorted(stops, starts[1:])]))
    sizes = stops - begins
    length = np.maximum(sizes, 1)

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return (sums[stops] - sums[begins]) / length

    lowered = lower_table()[codes]
    letters = letter_table()[codes]
    columns = [share(np.isin(codes, [ord(c) for c in marks])) for marks in _MARKS]
    columns += [share(letters), share(letters & (lowered != codes))]
    places, words = word_hashes(lowered, (lowered == 32) | (codes == 0))
    line = np.searchsorted(stops, places)
    count = np.maximum(np.bincount(line, minlength=len(stops)), 1)
    again = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    repeated = np.bincount(line[1:][again], minlength=len(stops)) / count
    columns += [repeated, np.log1p(sizes) / 8, np.minimum(length / count / 16, 2), sizes == 0]
    return np.stack(columns, 1).astype(np.float64), sizes, lines


def with_neighbours(features: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's own features, those of the lines before and after it, and a constant."""
    ends = np.cumsum(lines)
    before, after = np.roll(features, 1, 0), np.roll(features, -1, 0)
    before[ends - lines], after[ends - 1] = 0, 0
    return np.concatenate([features, before, after, np.ones((len(features), 1))], 1)


def chain_marginals(logits: np.ndarray, lines: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected counts of label pairs.

    All chains advance together, one line at a time.
    """
    good = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
    local, moves = np.stack([1 - good, good], 1), np.exp(pairs)
    order = np.argsort(-lines, kind="stable")
    starts, sizes = (np.cumsum(lines) - lines)[order], lines[order]
    alive = [int(np.searchsorted(-sizes, -t, "left")) for t in range(int(sizes[0]))]
    forward, backward = np.empty_like(local), np.ones_like(local)
    for t, chains in enumerate(alive):
        at = starts[:chains] + t
        state = local[at] * (forward[at - 1] @ moves if t else 1)
        forward[at] = state / state.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(alive) - 1, 0, -1):
        at = starts[: alive[t]] + t
        ahead = local[at] * backward[at]
        joint = forward[at - 1][:, :, None] * moves * ahead[:, None, :]
        expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        state = ahead @ moves.T
        backward[at - 1] = state / state.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), expected


def _fit_chain(inputs: np.ndarray, lines: np.ndarray, good: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the labels' penalised likelihood with Adam."""
    within = np.ones(len(good), bool)
    within[np.cumsum(lines) - lines] = False
    here = np.flatnonzero(within)
    observed = np.zeros((2, 2))
    np.add.at(observed, (good[here - 1].astype(int), good[here].astype(int)), 1)
    point = np.zeros(inputs.shape[1] + 4)
    mean, spread = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        marginals, expected = chain_marginals(inputs @ point[:-4], lines, point[-4:].reshape(2, 2))
        slope = np.concatenate([(good - marginals) @ inputs, (observed - expected).ravel()]) / len(good) - 1e-4 * point
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        point = point + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return point[:-4], point[-4:].reshape(2, 2)


def _good_share(good: np.ndarray, sizes: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each document's mean line probability, weighted by length; a line break counts as well."""
    first = np.cumsum(lines) - lines
    return np.add.reduceat(good * (sizes + 1), first) / np.add.reduceat(sizes + 1, first)


def fit_quality(features: np.ndarray, sizes: np.ndarray, lines: np.ndarray, labels: np.ndarray, *, steps: int = 150) -> QualityModel:
    """Fit the chain to labelled documents, then the curve from share of good text to score."""
    inputs = with_neighbours(features, lines)
    of_good = np.repeat(labels > 0, lines)
    weights, pairs = _fit_chain(inputs, lines, of_good.astype(float), steps)
    marginals, _ = chain_marginals(inputs @ weights, lines, pairs)
    weights, pairs = _fit_chain(inputs, lines, (of_good | (marginals > 0.5)).astype(float), steps)
    marginals, _ = chain_marginals(inputs @ weights, lines, pairs)
    share = _good_share(marginals, sizes, lines)
    slope, middle = 10.0, 0.5
    for _ in range(200):  # Newton steps of a penalised logistic regression
        score = 1 / (1 + np.exp(-np.clip(slope * (share - middle), -30, 30)))
        rows = np.stack([share, np.ones(len(share))], 1)
        curvature = rows.T @ (rows * (score * (1 - score))[:, None]) + np.diag([1e-2, 1e-2])
        terms = np.array([slope, -slope * middle])
        terms = terms + 0.5 * np.linalg.solve(curvature, rows.T @ (labels - score) - 1e-2 * terms)
        slope = terms[0] if abs(terms[0]) > 1e-6 else 1e-6
        middle = -terms[1] / slope
    return QualityModel(weights, pairs, (float(slope), float(middle)))


def score_texts(model: QualityModel, texts: list[str]) -> np.ndarray:
    """Scores from 0 (bad) to 1 (good)."""
    features, sizes, lines = line_features(texts)
    marginals, _ = chain_marginals(with_neighbours(features, lines) @ model.weights, lines, model.pairs)
    slope, middle = model.curve
    return 1 / (1 + np.exp(-np.clip(slope * (_good_share(marginals, sizes, lines) - middle), -30, 30)))


def lines_to_fit(count: int, most: int) -> np.ndarray:
    """The places of all lines, or of runs from beginning to end that make up at most ``most``."""
    if count <= most:
        return np.arange(count)
    runs = min(FIT_RUNS, most)
    length = most // runs
    return (np.linspace(0, count - length, runs).astype(int)[:, None] + np.arange(length)).ravel()


def _describe(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for first, texts in text_groups(batch.column(0).to_pylist()):
                features, sizes, lines = line_features(texts)
                places = [end - n + lines_to_fit(n, most) for n, end in zip(lines, np.cumsum(lines), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(labels[first : first + len(texts)], pa.int32()),
                        pa.array([sizes[p].astype("<i8").tobytes() for p in places], pa.binary()),
                        pa.array([features[p].tobytes() for p in places], pa.binary()),
                    ],
                    ["label", "sizes", "features"],
                )

    return run


def learn_quality(documents: DataFrame, labels: DataFrame, *, fit_documents: int = 4000) -> QualityModel:
    """Fit on at most ``fit_documents`` labelled documents, those with the least hash of their id.

    ``documents`` has (doc_id, text), ``labels`` (doc_id, quality). Without labelled documents
    of both kinds every score is the share of documents labelled good, or 0.5 without any.
    Very long documents take part with runs of their lines, which bounds the fit to
    ``MOST_FIT_LINES`` lines.
    """
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_documents)
    rows = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select("text", "quality")
        .mapInArrow(_describe(max(MOST_FIT_LINES // fit_documents, 1)), "label int, sizes binary, features binary")
        .collect()
    )
    rows.sort(key=lambda row: (row["label"], row["sizes"], row["features"]))
    quality = np.array([row["label"] for row in rows], float)
    if len(set(quality > 0)) < 2:
        width = 3 * line_features([""])[0].shape[1] + 1
        share = float(np.clip((quality > 0).mean(), 0.01, 0.99)) if len(rows) else 0.5
        return QualityModel(np.zeros(width), np.zeros((2, 2)), (1.0, 0.5 - float(np.log(share / (1 - share)))))
    sizes = [np.frombuffer(row["sizes"], "<i8") for row in rows]
    lines = np.array([len(s) for s in sizes])
    features = np.frombuffer(b"".join(row["features"] for row in rows)).reshape(int(lines.sum()), -1)
    return fit_quality(features, np.concatenate(sizes), lines, (quality > 0).astype(float))


def _score(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_texts(model, texts) for _, texts in text_groups(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.empty(0), *scores]))], ["key", "score"]
            )

    return run


def score_documents(documents: DataFrame, model: QualityModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for every row; a NULL text counts as empty, and other columns are ignored."""
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, score double"
    return rows.mapInArrow(_score(model), schema).withColumnRenamed("key", key)


def document_quality(spark: SparkSession, folder: str, *, keep_from: float = 0.7) -> DataFrame:
    """Learn line quality from three quarters of the labels and score all documents."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return score_documents(documents, learn_quality(documents, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= keep_from).cast("int").alias("predicted"),
    )
