"""Hash fingerprints for comparing groups of rows without joining them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64


def fingerprint(*columns: str) -> Column:
    """Return an order-independent aggregate that is equal for groups containing the same rows.

    It combines the row count with two independent sums of 64-bit row hashes, so the collision
    probability is about 1 in ``2 ** 128``. Include a sequence number to make it order-sensitive.
    """
    # xxhash64 skips nulls, so include null flags to keep (x, null) and (null, x) from colliding.
    hash_inputs = [expr for name in columns for expr in (col(name).isNull(), col(name))]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(19,0)"))
        for seed in (1, 2)
    ]
    return struct(
        count("*").alias("rows"),
        hash_sums[0].alias("first"),
        hash_sums[1].alias("second"),
    )
