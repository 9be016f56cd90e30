"""Identify languages with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one vector:
the product of its letters' vectors, each rotated by its position. A text's vector is the sum of
its runs' vectors, and a language's prototype is the sum of its texts' directions. A text is in
the language whose prototype has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import code_points, each_text, letter_table, lower_table, text_groups
from tidemark.llm.shared import map_batches, read_table

DIMENSIONS = 1024
_LETTERS = 1024
#: Kinds of runs whose vectors are held at once, and the characters that a text counts for at least in a group.
_RUNS_AT_ONCE, _LEAST_CHARS = 2_048, 250
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageProfiles:
    """Unit prototypes, one row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


@cache
def _letter_vectors() -> np.ndarray:
    """Vectors of the separator (0) and of letters; letters far apart in Unicode may share one."""
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (_LETTERS, DIMENSIONS))


@cache
def _letter_index() -> np.ndarray:
    index = 1 + lower_table() % (_LETTERS - 1)
    return np.where(letter_table(), index, 0).astype(np.int64)


def text_vectors(texts: list[str]) -> np.ndarray:
    """One vector per text, scaled to length 1; zero for a text without letters."""
    codes, starts = code_points(texts)
    letters = _letter_index()[codes]
    padded = np.concatenate([[0], letters, [0]])
    runs = (padded[:-2] * _LETTERS + padded[1:-1]) * _LETTERS + padded[2:]
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    lettered = letters > 0
    pairs, counts = np.unique(owner[lettered] << 30 | runs[lettered], return_counts=True)
    kinds, column = np.unique(pairs & ((1 << 30) - 1), return_inverse=True)
    first, second, third = (np.roll(_letter_vectors(), turn, 1) for turn in range(3))
    by_kind = np.argsort(column, kind="stable")
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(kinds), _RUNS_AT_ONCE):
        some = kinds[start : start + _RUNS_AT_ONCE]
        held = by_kind[slice(*np.searchsorted(column, [start, start + len(some)], sorter=by_kind))]
        amounts = np.zeros((len(texts), len(some)), np.float32)
        amounts[pairs[held] >> 30, column[held] - start] = counts[held]
        bound = first[some >> 20] * second[some >> 10 & 1023] * third[some & 1023]
        vectors += amounts @ bound.astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(1).to_pylist()
        for first, texts in text_groups(each_text(batch.column(0)), least=_LEAST_CHARS):
            for language, vector in zip(languages[first:], text_vectors(texts), strict=False):
                sums[language] = sums.get(language, 0) + vector.astype(np.float64)
    for language, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)],
            ["language", "dimension", "total"],
        )


def learn_profiles(documents: DataFrame, *, text: str = "text", language: str = "lang") -> LanguageProfiles:
    """Prototypes of all languages in the labelled rows; rows without text or label are ignored.

    Tasks sum their texts' vectors, so only one vector per language reaches the driver.
    """
    labelled = documents.select(F.col(text), F.col(language)).where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sums = (
        map_batches(labelled, _bundle, "language string, dimension int, total double")
        .groupBy("language", "dimension")
        .agg(F.sum("total").alias("total"))
        .collect()
    )
    languages = tuple(sorted({row["language"] for row in sums}))
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for row in sums:
        prototypes[languages.index(row["language"]), row["dimension"]] = row["total"]
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return LanguageProfiles(languages, prototypes.astype(np.float32))


def _identify(profiles: LanguageProfiles, at: int, keep: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*profiles.languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(each_text(batch.column(at)), least=_LEAST_CHARS):
                vectors = text_vectors(texts)
                cosines = np.concatenate([vectors @ profiles.prototypes.T, np.full((len(texts), 1), -2)], axis=1)
                best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), len(names) - 1)
                scores = np.clip(cosines[np.arange(len(texts)), best], 0, 1).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(texts)).columns[:keep], pa.array(names[best], pa.string()), pa.array(scores)],
                    [*(str(i) for i in range(keep)), "lang_pred", "score"],
                )

    return run


def identify_languages(documents: DataFrame, profiles: LanguageProfiles, *, text: str = "text", keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred`` and ``score``, the cosine from 0 to 1.

    A NULL text, one without letters, and any text when no language was learned are ``und``
    with score 0. Of languages with equal cosines the first in alphabetical order is taken.

    A text that is kept is sent to the Python tasks once, not once more to be judged.
    """
    at = keep.index(text) if text in keep else len(keep)
    rows = documents.select(*(F.col(f"`{c}`") for c in keep), *([F.col(text).alias("_text")] if at == len(keep) else []))
    schema = ", ".join(f"`{i}` {field.dataType.simpleString()}" for i, field in enumerate(rows.schema.fields[: len(keep)]))
    found = map_batches(rows, _identify(profiles, at, len(keep)), f"{schema}, lang_pred string, score double")
    return found.toDF(*keep, "lang_pred", "score")


def held_out(key: Column) -> Column:
    """Whether a row is kept out of all learning: a fixed quarter, chosen by a checksum of its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn profiles from three quarters of the documents and identify the language of all."""
    documents = read_table(spark, folder, "documents")
    profiles = learn_profiles(documents.where(~held_out(F.col("doc_id"))))
    return identify_languages(documents, profiles, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
