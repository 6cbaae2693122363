"""Deterministic user bucketing compatible with standard XXH64 implementations outside Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts with seed 42 and uses each argument's hash as the seed for the next.
# This is the only 64-bit value that hashes to 0 with seed 42, so the next argument gets seed 0.
ZERO_SEED_PREFIX = -365884300664092260


def xxh64(key: Column) -> Column:
    """Compute XXH64 with seed 0 as a signed long. Long keys hash as eight little-endian bytes."""
    return F.xxhash64(F.lit(ZERO_SEED_PREFIX), key)


def hash_bucket(key: Column, num_buckets: int) -> Column:
    """Return the key's unsigned XXH64 hash modulo ``num_buckets``."""
    signed_hash = xxh64(key)
    unsigned_offset = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return F.pmod(F.pmod(signed_hash, num_buckets) + unsigned_offset, num_buckets).cast(
        "int"
    )
