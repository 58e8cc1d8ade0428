"""Deterministic pseudorandom values derived from a row's key.

``rand(seed)`` depends on the partitioning, so it changes between runs and when a lost task is retried.
Hashing the key gives a row the same value regardless of partitioning or recomputation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring, xxhash64

from txrisk.functions.columns import ColumnOrName, as_column

DEFAULT_SEED = 42


def uniform_draw(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1), independent for each salt. Uses MD5 so any SQL engine can reproduce it."""
    digest = md5(concat(lit(f"{seed}:{salt}:"), as_column(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)


def shuffle_key(row_id: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a 64-bit sort key for pseudorandom row ordering. Distinct ``bigint`` ids never collide."""
    return xxhash64(lit(f"{seed}:{salt}"), as_column(row_id).cast("bigint"))
