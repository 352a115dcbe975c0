"""The landing folder: its listing, the goals CSV and the quarantine list.

The folder is read as a binary-file listing (``path``, ``modification_time``,
``length``, ``content``), either from a stored table or straight from storage
with Spark's ``binaryFile`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.sources.workbook import UNREADABLE, unreadable_files

GOAL_HEADERS = {"brand_desc": "Marca", "goal": "Meta", "year": "Ano"}


def read_landing_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List a landing folder with Spark's binaryFile source, in the listing's column names."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(folder)
    return files.select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def landing_manifest(landing: DataFrame) -> DataFrame:
    """Non-empty files with size and modification time; no file is opened."""
    return landing.filter(F.col("length") > 0).select("path", "length", "modification_time")


def goals_csv_rows(landing: DataFrame, keep_source: bool = False) -> DataFrame:
    """Rows of the goals CSV files: text fields mapped by the header line.

    UTF-8, leading byte-order mark removed, LF line ends (a trailing CR is
    dropped), ';' separators without quoting.  Every value stays text as
    written; a missing field is NULL.  With ``keep_source`` the file's path
    is kept as ``_source``.
    """
    files = landing.filter(F.lower(F.col("path")).endswith(".csv") & (F.col("length") > 0))
    text = F.regexp_replace(F.decode(F.col("content"), "UTF-8"), "^\ufeff", "")
    split_lines = files.select(F.col("path").alias("_source"), F.split(text, "\n").alias("_lines"))
    exploded = split_lines.select(
        "_source",
        F.split(F.regexp_replace(F.element_at("_lines", 1), "\r$", ""), ";").alias("header"),
        F.posexplode("_lines").alias("pos", "line"),
    )
    body = exploded.filter(F.col("pos") > 0).withColumn("line", F.regexp_replace("line", "\r$", ""))
    body = body.filter(F.col("line") != "").withColumn("fields", F.split("line", ";", -1))
    columns = []
    for name, header in GOAL_HEADERS.items():
        at = F.array_position(F.col("header"), header).cast("int")
        columns.append(F.when(at > 0, F.try_element_at(F.col("fields"), at)).alias(name))
    if keep_source:
        columns.append(F.col("_source"))
    return body.select(*columns)


def landing_quarantine(landing: DataFrame, decoded: DataFrame) -> DataFrame:
    """Files that cannot be staged, with the first reason that applies."""
    lower = F.lower(F.col("path"))
    listed = landing.select(
        "path",
        "length",
        "modification_time",
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(~(lower.endswith(".xlsx") | lower.endswith(".csv")), F.lit("unsupported_type"))
        .alias("reason"),
    )
    broken = unreadable_files(decoded).select("path", F.col("reason").alias("_decoded"))
    joined = listed.join(broken, "path", "left")
    reason = F.coalesce(F.col("reason"), F.col("_decoded"))
    return joined.filter(reason.isNotNull()).select(
        "path", "length", "modification_time", reason.alias("reason")
    )


__all__ = ["UNREADABLE", "goals_csv_rows", "landing_manifest", "landing_quarantine", "read_landing_folder"]
