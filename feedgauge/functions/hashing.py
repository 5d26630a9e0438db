"""Hashes of user ids that other systems can reproduce with a standard library."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_GROUPS = 2**31 - 1

# Spark's xxhash64 starts from seed 42 and uses each argument's hash as the seed of the next.
# This number hashes to 0, so the argument after it gets the standard seed.
ZERO_HASH_INPUT = -365884300664092260


def assign_salted_group(user_id_col: str, salt: str, num_groups: int) -> Column:
    """Return the MD5 digest of `<id>-<salt>` as a 128-bit integer, modulo `num_groups`.

    The digest is reduced 32 bits at a time to avoid bigint overflow.
    """
    _check_group_count(num_groups)
    digest = F.md5(F.concat(F.col(user_id_col).cast("string"), F.lit(f"-{salt}")))
    return F.aggregate(
        F.regexp_extract_all(digest, F.lit("(.{8})")),
        F.lit(0).cast("bigint"),
        lambda acc, chunk: (acc * 2**32 + F.conv(chunk, 16, 10).cast("bigint"))
        % num_groups,
    ).cast("int")


def hash_bucket(user_id_col: str, num_buckets: int) -> Column:
    """Return the unsigned XXH64 hash (seed 0) of the 8-byte id, modulo `num_buckets`."""
    _check_group_count(num_buckets)
    signed_hash = F.xxhash64(F.lit(ZERO_HASH_INPUT), F.col(user_id_col).cast("bigint"))
    unsigned_offset = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return ((F.pmod(signed_hash, num_buckets) + unsigned_offset) % num_buckets).cast(
        "int"
    )


def _check_group_count(count: int) -> None:
    if not 1 <= count <= MAX_GROUPS:
        raise ValueError(
            f"the number of groups must be between 1 and {MAX_GROUPS}, not {count}"
        )
