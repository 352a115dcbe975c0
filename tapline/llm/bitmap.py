"""A filter of fixed size for 64-bit keys, which tasks hold to drop rows before a join.

It never drops a key it was made with.  The more keys it holds, the more others
it lets through; the join behind it is right either way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tapline.llm.words import mix

#: 2 to the power of 27 bits are 16 MB, whatever the number of keys.
SIZE = 27


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = mix(keys.view(np.uint64)) >> np.uint64(64 - SIZE)
    return (place >> np.uint64(3)).astype(np.int64), (1 << (place & np.uint64(7))).astype(np.uint8)


def key_filter(keys: DataFrame) -> np.ndarray:
    """The filter of the long values in the only column of ``keys``."""

    def octets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, bit = _places(batch.column(0).to_numpy())
            octet, index = np.unique(at, return_inverse=True)
            bits = np.zeros(len(octet), dtype=np.uint8)
            np.bitwise_or.at(bits, index, bit)
            yield pa.RecordBatch.from_arrays([pa.array(octet.astype(np.int32)), pa.array(bits.astype(np.int16))], names=["octet", "bits"])

    merged = keys.mapInArrow(octets, "octet int, bits short").groupBy("octet").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << SIZE - 3, dtype=np.uint8)
    out[merged["octet"].to_numpy()] = merged["bits"].to_numpy()
    return out


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter lets through."""
    at, bit = _places(keys)
    return bits[at] & bit > 0
