"""From raw documents to token ids: filter, remove copies, remove overlaps, encode.

``STAGES`` lists the steps.  Each takes the session, the documents that the
step before it kept, and the folder of input tables.  ``run`` writes each
result as Parquet and reads it again for the next, so a lost executor never
repeats more than one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import byte_bpe, decontamination, quality, repeated_text, simhash
from pedalflow.llm.queries import read
from pedalflow.session import work_root

# Fifty words of four letters and a space: longer repeated passages go, in any of the languages.
PASSAGE_BYTES = 250


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, accepts."""
    model = quality.train(docs, read(spark, folder, "labels"), metadata=["n_chars"])
    if model is None:
        return docs
    scored = quality.score(docs, model, metadata=["n_chars"])
    return scored.filter(F.col("score") >= quality.GOOD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that occur more than once."""
    left = repeated_text.remove_repeats(docs, length=PASSAGE_BYTES, as_text=True).withColumn("text", F.col("kept"))
    return left.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't overlap with the benchmark."""
    found = decontamination.find_items(docs, read(spark, folder, "benchmark"))
    return found.filter(~F.col("contaminated")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, and whether these decode to the text again."""
    encoded = byte_bpe.encode(docs, decoded=True)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumn("round_trip", same).drop("decoded")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_text", cut_repeats),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    out = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
