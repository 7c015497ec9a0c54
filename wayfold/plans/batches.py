"""Split a backlog into batches for processing in arrival order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx


def split_into_batches(
    backlog: DataFrame, arrival_id_col: str, batches: int
) -> Iterator[DataFrame]:
    """Split ``backlog`` into at most ``batches`` ranges of ``arrival_id_col`` with roughly equal row counts."""
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        backlog.agg(percentile_approx(arrival_id_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    remaining = backlog
    for boundary in sorted(set(boundaries or ())):
        yield remaining.filter(col(arrival_id_col) <= boundary)
        remaining = backlog.filter(col(arrival_id_col) > boundary)
    yield remaining
