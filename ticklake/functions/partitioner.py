"""The topic client's default key partitioner.

A keyed message goes to partition ``(murmur2(key) & 0x7fffffff) % N``, where
murmur2 is the 32-bit MurmurHash2 variant the topic client uses with seed
0x9747b28c. Spark's built-in hashes (murmur3, xxhash64) give other values,
so this one runs as a vectorised pandas UDF; keys repeat heavily (one per
trader), so each batch hashes each distinct key once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash2 parameters used by the topic client's partitioner.
SEED = 0x9747B28C
M = 0x5BD1E995
R = 24
_MASK = 0xFFFFFFFF


def murmur2(data: bytes) -> int:
    """32-bit MurmurHash2 of ``data`` as a signed int, as the topic client computes it."""
    length = len(data)
    h = (SEED ^ length) & _MASK
    whole = length - length % 4
    for i in range(0, whole, 4):
        k = data[i] | (data[i + 1] << 8) | (data[i + 2] << 16) | (data[i + 3] << 24)
        k = (k * M) & _MASK
        k ^= k >> R
        k = (k * M) & _MASK
        h = (h * M) & _MASK
        h ^= k
    tail = length % 4
    if tail == 3:
        h ^= data[whole + 2] << 16
    if tail >= 2:
        h ^= data[whole + 1] << 8
    if tail >= 1:
        h ^= data[whole]
        h = (h * M) & _MASK
    h ^= h >> 13
    h = (h * M) & _MASK
    h ^= h >> 15
    return h - (1 << 32) if h & 0x80000000 else h


def key_partition(key: bytes, partitions: int) -> int:
    """Partition of a message key among ``partitions``."""
    return (murmur2(key) & 0x7FFFFFFF) % partitions


def key_partition_column(key: Column, partitions: int) -> Column:
    """Column of the default partitioner's choice for binary keys (NULL for NULL keys)."""

    @F.pandas_udf("int")
    def _partition(keys: pd.Series) -> pd.Series:
        seen: dict[bytes, int] = {}
        out = []
        for k in keys:
            if k is None:
                out.append(None)
                continue
            k = bytes(k)
            p = seen.get(k)
            if p is None:
                p = seen[k] = key_partition(k, partitions)
            out.append(p)
        return pd.Series(out, dtype="Int32")

    return _partition(key)
