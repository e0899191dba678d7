"""Each operator over the tables of a folder: functions of (spark, folder) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagescope.llm import credentials
from usagescope.llm.alignment import align_tokens, weigh_links
from usagescope.llm.decontamination import find_benchmark_text, ids_digest
from usagescope.llm.identifiers import KINDS, find_identifiers, learn_patterns
from usagescope.llm.language import fit_language, identify_language
from usagescope.llm.near_copies import near_copies
from usagescope.llm.neighbours import nearest
from usagescope.llm.packing import cut_documents, pack
from usagescope.llm.quality import fit_quality, score_quality
from usagescope.llm.ranking import index_documents, rank_documents
from usagescope.llm.shards import Tree, place_documents
from usagescope.llm.toxicity import fit_toxicity, score_toxicity

#: A document counts as toxic, or as good, from this score on.
LIKELY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, so that scores can be judged on it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside a held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs.where(~_held_out(4, 2)), _table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        _held_out(4, 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= LIKELY).cast("int").alias("predicted"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-copies that it belongs to."""
    return near_copies(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document repeats, and from which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, _table(spark, folder, "benchmark"), keep_text=False)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        ids_digest("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 40, by its id alone, and its shard once there are 41."""
    tree = Tree.even(regions=5, racks=2, shards=4)
    return place_documents(_table(spark, folder, "documents"), tree, tree.grown()).withColumn("law", F.lit("key"))


def _vocabulary(name: str) -> bytes:
    """The content of a vocabulary file in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of 1024."""
    return pack(cut_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    return rank_documents(index_documents(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual their links are in the whole corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, _vocabulary("byte_bpe_50k.tiktoken"), _vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    return weigh_links(aligned.select("doc_id", *counts, digest, "pairs", "times")).select(
        "doc_id", *counts, "n_best", "count_sum", "groups_sha256"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, among all the others."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside a held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs.where(~_held_out(5, 0)), _table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        _held_out(5, 0).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= LIKELY).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those that name theirs outside a held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), fit_language(docs.where(~_held_out(4, 2))))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _span_columns(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """How many spans there are of each known kind, a digest of these, and all spans."""

    def of(*chosen: str) -> Column:
        return F.filter(spans, lambda x: x["kind"].isin(*chosen))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(_listed(of(*kinds)), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans")]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers in every document: how many of each known form, and where all of them stand."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return find_identifiers(docs, learn_patterns(docs)).select("doc_id", *_span_columns("identifiers", KINDS))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where all of them stand."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = credentials.fit_secrets(credentials.label_findings(docs))
    return credentials.find_secrets(docs, model).select("doc_id", *_span_columns("secrets", credentials.KINDS))
