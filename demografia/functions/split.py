"""Reproducible train-test buckets from a key's hash.

A row's bucket depends only on its key, never on partitioning or row order,
so every engine and every rerun assigns the same rows to the test set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 42
TEST_BUCKETS = 20  # buckets 0-19 of 100 are the test set (about a fifth)


def split_bucket(key: Column, seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer, mod 100."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def is_test_bucket(bucket: Column, test_buckets: int = TEST_BUCKETS) -> Column:
    return bucket < F.lit(test_buckets)
