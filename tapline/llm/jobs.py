"""The text operators as jobs over a folder of Parquet tables: ``(spark, folder)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tapline.llm import byte_bpe, collocations, decontamination, line_dedup, near_dedup, quality, url_filter, vector_dedup, warc
from tapline.llm.scratch import Scratch

#: The rank file among the tokenizer files that the environment variable TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Hosts and paths that are decided without a look at the lists.
URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, to keep one text of each."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def run_copied_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier documents hold, to train on each passage once."""
    return line_dedup.remove_copied_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, which would spoil an evaluation."""
    return decontamination.mark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def run_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens and the text decoded from them, as counts and digests."""
    encoded = byte_bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), rank_file()).drop("text")
    decoded = byte_bpe.decode_texts(encoded, rank_file())
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, by rules that the labels certify."""
    return quality.judge_texts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl into the corpus: by rules, else not those of hosts that mostly feed advertising."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.tracking_hosts(pages))


def run_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: what each record holds or refers to."""
    warc.register(spark)
    archive = Scratch(spark, "archive").path("pages")
    warc.archive_records(_table(spark, folder, "pages")).write.format("warc").mode("append").save(archive)
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    return spark.read.format("warc").load(archive).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's fixed expressions, to be treated as one term."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's group of near copies, to keep one of each."""
    return vector_dedup.near_vectors(_table(spark, folder, "embeddings"))
