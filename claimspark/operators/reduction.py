"""Tree reduction of per-partition results, with a bounded fan-in per task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from claimspark import settings

SOURCE_PARTITION = "origin"


def tree_reduce_by_key(
    partials: DataFrame,
    keys: Sequence[str],
    merge: Callable[[GroupedData], DataFrame],
    num_partitions: int,
) -> GroupedData:
    """Merge adjacent partitions down to the fan-in limit, then group by ``keys`` for a final merge.

    ``partials`` must have at most one row per key in each of its ``num_partitions`` partitions.
    ``merge`` must reduce a group to one such row and preserve the grouping columns: the keys and
    `SOURCE_PARTITION`.
    """
    fan_in = max(settings.PARTS_PER_MERGE.get(partials.sparkSession), 2)
    partition_id = F.spark_partition_id()
    while num_partitions > fan_in:
        batched = partials.withColumn(SOURCE_PARTITION, F.floor(partition_id / fan_in))
        partials = merge(batched.groupBy(*keys, SOURCE_PARTITION))
        partition_id = F.col(SOURCE_PARTITION)
        num_partitions = -(-num_partitions // fan_in)
    return partials.groupBy(*keys)
