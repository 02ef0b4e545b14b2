"""Size thresholds at which operators switch strategy. They affect performance, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size threshold that can be overridden through a Spark config key."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows to process in a single task, such as a window partition, a histogram or a graph.
TASK_ROWS = ConfigurableLimit("spark.tripmart.taskRows", 50_000)

# Maximum measured size at which a lookup table is broadcast.
BROADCAST_BYTES = ConfigurableLimit("spark.tripmart.broadcastBytes", 32 << 20)

# Row count up to which rewriting or shuffling a stored table is cheaper than pruning it first.
SMALL_TABLE_ROWS = ConfigurableLimit("spark.tripmart.smallTableRows", 10_000_000)

# Minimum estimated size for partitioning a write by date; smaller writes would produce tiny files.
DATE_PARTITION_BYTES = ConfigurableLimit("spark.tripmart.dateFolderBytes", 1 << 30)

# Input size above which an extra pass over the keys is cheaper than shuffling full rows.
LARGE_DATA_BYTES = ConfigurableLimit("spark.tripmart.bulkyBytes", 8 << 20)

# Maximum size at which a text file is read by a single task.
SMALL_FILE_BYTES = ConfigurableLimit("spark.tripmart.smallFileBytes", 16 << 20)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for large shuffles, at least the default parallelism."""
    partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(partitions, spark.sparkContext.defaultParallelism)
