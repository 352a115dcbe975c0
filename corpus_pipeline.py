"""From raw documents to token ids: the stages a training corpus passes.

Each stage takes what the one before kept and returns it as the columns of
``documents``; the last adds the token ids.  ``run`` writes each stage's rows
to the shared checkpoint folder and reads them again, so that a stage starts
from stored rows and a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tapline.llm.byte_bpe import decode_texts, encode_texts
from tapline.llm.decontamination import find_leaks
from tapline.llm.expressions import SPACES
from tapline.llm.jobs import rank_file
from tapline.llm.line_dedup import remove_copied_lines
from tapline.llm.near_dedup import near_duplicates
from tapline.llm.quality import judge_texts
from tapline.llm.scratch import Scratch


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows with one of the ids; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_bad_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep; of rows that share an id, all go if one fails."""
    judged = judge_texts(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, judged.filter("not kept"))


def drop_copied_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of earlier ones; a document that held nothing else goes."""
    cleaned = remove_copied_lines(docs)
    emptied = (F.col("removed_lines") > 0) & (F.length(F.translate("text", SPACES, "")) == 0)
    length = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.filter(~emptied).withColumn("n_chars", length).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).filter("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark questions in them."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids, and whether these decode to the same text."""
    encoded = encode_texts(docs, rank_file()).withColumn("original", F.coalesce("text", F.lit("")))
    decoded = decode_texts(encoded.withColumnRenamed("text", "_text"), rank_file())
    return decoded.withColumn("round_trip", F.col("text") == F.col("original")).drop("text", "original").withColumnRenamed("_text", "text").select(*docs.columns, "tokens", "round_trip")


STAGES = [
    ("quality rules", drop_bad_texts),
    ("line dedup", drop_copied_lines),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    scratch = Scratch(spark, "corpus")
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder), name.replace(" ", "-"))
        if before:
            scratch.drop(before)
        before = name.replace(" ", "-")
    return docs
