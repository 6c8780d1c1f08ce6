"""Spark session settings for tuning the library, with their defaults."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting that can be overridden in the session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a derived table that can be broadcast.
MAX_BROADCAST_BYTES = Setting("spark.claimspark.maxBroadcastBytes", 64 * 1024**2)
# Skew threshold: keys with more rows are split across tasks in joins and windows.
MAX_KEY_ROWS = Setting("spark.claimspark.maxKeyRows", 25_000)
# Maximum cells (rows x columns) sorted per task when shuffling wide rows for a join or window.
MAX_TASK_CELLS = Setting("spark.claimspark.maxTaskCells", 6_000_000)
# Maximum bytes read from each streaming source per micro-batch.
MAX_BYTES_PER_TRIGGER = Setting("spark.claimspark.maxBytesPerTrigger", 64 * 1024**3)
# Maximum batches since the last snapshot before a change log is compacted into a new snapshot.
MAX_LOG_BATCHES = Setting("spark.claimspark.maxLogBatches", 16)
# Number of per-partition sketches merged by each task before the final merge.
SKETCHES_PER_MERGE = Setting("spark.claimspark.sketchesPerMerge", 1000)
# Number of per-partition histograms or Hessians summed by each task in a tree aggregation.
PARTS_PER_MERGE = Setting("spark.claimspark.partsPerMerge", 64)
# Maximum sampled rows for training a random forest subtree in a single task.
MAX_BRANCH_ROWS = Setting("spark.claimspark.maxBranchRows", 50_000)
# Whether CSV fields may contain line breaks. Set to 0 to skip the scan that detects them.
CSV_LINE_BREAKS = Setting("spark.claimspark.csvLineBreaks", 1)
# Maximum rows per exported CSV file. These files are not splittable, so each is read by one task.
CSV_ROWS_PER_FILE = Setting("spark.claimspark.csvRowsPerFile", 50_000)
# Number of independent Spark jobs, such as model fits, that a step runs concurrently.
PARALLEL_FITS = Setting("spark.claimspark.parallelFits", 8)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
