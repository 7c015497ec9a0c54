"""Settings that the library reads from the Spark session."""

from pyspark.sql import SparkSession

BLOCK_BITS = "spark.wayfold.blockBits"
BROADCAST_BYTES = "spark.wayfold.broadcastBytes"
TASK_ROWS = "spark.wayfold.taskRows"
JDBC_URL = "spark.wayfold.jdbcUrl"
JDBC_CONNECTIONS = "spark.wayfold.jdbcConnections"


def get_block_bits(spark: SparkSession) -> int:
    """Return the block size exponent ``n``. Ordered operations process trips in blocks of ``2 ** n`` steps."""
    return int(spark.conf.get(BLOCK_BITS, "14"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per sort or aggregation task. Larger inputs use more tasks, not larger ones."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def get_jdbc_url(spark: SparkSession) -> str | None:
    """Return the JDBC URL for publishing SQL tables. If unset, tables are published to the Spark catalog."""
    return spark.conf.get(JDBC_URL, None)


def get_jdbc_connection_count(spark: SparkSession) -> int:
    """Return the number of JDBC connections used to read or write a table."""
    return int(spark.conf.get(JDBC_CONNECTIONS, "8"))
