"""Document lengths in flat token files that have no index.

A token file is a row of 16- or 32-bit ids; a separator id ends each document.
Tasks scan blocks of a file on their own for separators.  A document that
crosses blocks is put together afterwards: a running maximum over the blocks of a
file tells where the last separator before a block was, and a running sum how
many documents ended before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: ``nth`` counts a block's separators; the file's end is a separator too if tokens follow the last.
SEPARATORS = "file string, block long, nth long, position long, ended boolean"


@dataclass
class Block(InputPartition):
    file: str
    number: int
    start: int
    tokens: int
    last: bool


class SeparatorReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.separator = int(options["separator"])
        self.kind = np.dtype(options.get("type", "<u2"))
        self.block = int(options.get("blockTokens", 16 << 20))

    def partitions(self) -> list[Block]:
        system, root = fs.FileSystem.from_uri(self.path)
        blocks = []
        for info in system.get_file_info(fs.FileSelector(root)):
            if not info.is_file or info.base_name.startswith(("_", ".")):
                continue
            tokens, rest = divmod(info.size, self.kind.itemsize)
            if rest:
                raise ValueError(f"{info.base_name} ends within a token")
            starts = range(0, tokens, self.block)
            blocks += [Block(info.base_name, n, at, min(self.block, tokens - at), at + self.block >= tokens) for n, at in enumerate(starts)]
        return blocks or [Block("", 0, 0, 0, False)]

    def read(self, block: Block) -> Iterator[pa.RecordBatch]:
        if not block.tokens:
            return
        system, root = fs.FileSystem.from_uri(self.path)
        with system.open_input_file(f"{root}/{block.file}") as file:
            ids = np.frombuffer(file.read_at(block.tokens * self.kind.itemsize, block.start * self.kind.itemsize), dtype=self.kind)
        found = np.flatnonzero(ids == self.separator)
        ended = np.ones(len(found), dtype=bool)
        if block.last and ids[-1] != self.separator:
            found, ended = np.append(found, len(ids)), np.append(ended, False)
        for at in range(0, len(found), 1 << 16):
            part = found[at : at + (1 << 16)]
            columns = [pa.array([block.file] * len(part)), pa.array(np.full(len(part), block.number)), pa.array(np.arange(at, at + len(part))), pa.array(part + block.start), pa.array(ended[at : at + len(part)])]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "block", "nth", "position", "ended"])


class SeparatorSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "token_separators"

    def schema(self) -> str:
        return SEPARATORS

    def reader(self, schema) -> SeparatorReader:
        return SeparatorReader(dict(self.options))


def count_tokens(spark: SparkSession, path: str, separator: int, kind: str = "<u2", block_tokens: int = 16 << 20) -> DataFrame:
    """One row per document in the token files of a folder: ``file``, ``document``, ``n_tokens`` and ``ended``.

    ``document`` counts from 0 in a file; ``n_tokens`` leaves the separator out,
    so two separators in a row enclose a document of no tokens.  ``ended`` is
    false for tokens after a file's last separator.  Empty files have no
    documents; files whose names begin with ``_`` or ``.`` are not read.
    """
    spark.dataSource.register(SeparatorSource)
    options = {"separator": separator, "type": kind, "blockTokens": block_tokens}
    found = spark.read.format("token_separators").options(**options).load(path)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        found.groupBy("file", "block")
        .agg(F.max("position").alias("last"), F.count("*").alias("documents"))
        .select("file", "block", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("before"), F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("done"))
    )
    in_block = Window.partitionBy("file", "block").orderBy("nth")
    previous = F.coalesce(F.lag("position").over(in_block), "before")
    return found.join(blocks, ["file", "block"]).select("file", (F.col("done") + F.col("nth")).alias("document"), (F.col("position") - previous - 1).alias("n_tokens"), "ended")
