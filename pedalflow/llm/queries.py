"""The operators of this subpackage over whole input tables.

Each function reads its table from ``folder`` and returns one row per input
row, with digests in place of long outputs, so results are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import (
    byte_bpe,
    decontamination,
    language,
    main_text,
    personal_data,
    quality,
    repeated_text,
    sharding,
    simhash,
)
from pedalflow.llm.samples import remainder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the default byte-level vocabulary."""
    encoded = byte_bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What each document holds of the benchmark's items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "n_chars")
    labels = read(spark, folder, "labels").filter(remainder("doc_id", 4) != 2)
    scored = quality.score(docs, quality.train(docs, labels, metadata=["n_chars"]), metadata=["n_chars"])
    return scored.select(
        "doc_id",
        (remainder("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= quality.GOOD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that state one."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.filter(remainder("doc_id", 5) != 0))
    return language.identify(docs.drop("lang"), model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    groups = simhash.group_near_duplicates(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = main_text.extract(read(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """A shard for every document, with nearly equal bytes in each."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    placed = sharding.assign_shards(docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    cut = repeated_text.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data; counts are of the kinds found without words nearby."""
    found = personal_data.find_spans(read(spark, folder, "documents").select("doc_id", "text"))
    kinds = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    plain = F.filter("personal_data", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[count(kind) for kind in kinds], F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans")
    )
