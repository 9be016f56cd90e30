"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads all documents that the one before it kept. All but the last return documents
with their columns unchanged: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.language import UNDETERMINED, identify_languages, learn_profiles
from tidemark.llm.ngram_join import Likeness, group_alike
from tidemark.llm.packing import VOCABULARY, pack
from tidemark.llm.personal_data import find_personal_data, mask_spans
from tidemark.llm.shared import checkpointed, read_table, stored
from tidemark.operators.key_filter import without_keys


#: A text of so many characters must be more like some language than chance explains: unrelated
#: vectors of 1,024 dimensions rarely have a cosine above 0.1, three standard deviations.
JUDGED_CHARS, LEAST_SCORE = 200, 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled documents are written in.

    Those are NULL, empty, without a letter, or unlike every language, as are other scripts and
    dumps of digits. A text too short to tell is kept if it has a letter. If no document is
    labelled, no language is known and nothing is kept.
    """
    found = identify_languages(docs, learn_profiles(docs), keep=docs.columns)
    known = (F.col("lang_pred") != UNDETERMINED) & ((F.length("text") < JUDGED_CHARS) | (F.col("score") >= LEAST_SCORE))
    return found.where(known).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Near duplicates share 80 % of their five-word shingles, directly or through others.
    """
    copies = group_alike(docs, Likeness(words=5, percent=80)).where("doc_id != component_id")
    return without_keys(docs, checkpointed(copies.select("doc_id")), "doc_id")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item, small edits included."""
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark"))
    return without_keys(docs, checkpointed(leaks.select("doc_id").distinct()), "doc_id")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, such as ``<email>``; ``n_chars`` follows the new text."""
    version = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    found = find_personal_data(docs.withColumn("version", version), key="version")
    found = found.where(F.size("spans") > 0).dropDuplicates(["version"])
    masked = docs.withColumn("version", version).join(found, "version", "left")
    text = F.when(F.col("spans").isNotNull(), mask_spans(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    size = F.when(F.col("spans").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("text", text).withColumn("n_chars", size).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked_benchmarks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
