"""From raw documents to training sequences: toxic text, near-copies and benchmark text go, identifiers are masked."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagescope.llm.batches import free_name
from usagescope.llm.decontamination import find_benchmark_text
from usagescope.llm.identifiers import learn_patterns, mask_identifiers
from usagescope.llm.near_copies import near_copies
from usagescope.llm.packing import cut_documents, pack
from usagescope.llm.toxicity import fit_toxicity, score_toxicity
from usagescope.sources.storage import shared_dir

#: Documents with this toxicity or more are rejected.
TOXIC = 0.3


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from all labelled ones among them, does not reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_toxicity(docs, model, keep_text=True)
    return scored.where(F.col("toxicity") < TOXIC).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-copies one document: the one with the smallest id, and any without an id last.

    Where rows share an id, a hash of their texts decides; of repeated rows one stays.
    """
    parts = {"_no_id": F.col("doc_id").isNull(), "_id": F.coalesce("doc_id", F.lit(0)), "_text": F.xxhash64("text")}
    keys = {free_name(docs, name): part for name, part in parts.items()}
    rows = docs.withColumns(keys)
    copies = near_copies(rows.select("doc_id", "text", *keys))
    first = copies.groupBy("group").agg(F.min(F.struct(*keys)).alias("first")).select("first.*")
    return rows.join(first.hint("merge"), [*keys], "left_semi").dropDuplicates([*keys]).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where("n_hit = 0").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal identifiers masked in their texts."""
    masked = mask_identifiers(docs, learn_patterns(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of 1024."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        return pack(cut_documents(docs, ranks.read()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", reject_toxic),
    ("near_copies", keep_one_copy),
    ("benchmark_text", drop_benchmark_text),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table documents; each stage's result is written to shared storage for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
