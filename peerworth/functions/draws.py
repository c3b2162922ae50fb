"""Deterministic, hash-based random numbers that are stable across task retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from peerworth.functions.numeric import ColumnOrName

_MANTISSA_BITS = 53


def random_unit(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a uniform random value in [0, 1), independent for each seed, salt and key."""
    hash_value = xxhash64(lit(f"{seed}/{salt}"), *keys)
    return shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / 2.0**_MANTISSA_BITS


def scale_to_range(
    low: Column | float, high: Column | float, unit_value: Column
) -> Column:
    """Scale a value from [0, 1) to [low, high)."""
    return unit_value * (high - low) + low


def hash_bucket(num_buckets: Column | int, *keys: ColumnOrName) -> Column:
    """Hash the keys uniformly to a bucket ID from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
