"""Keep task size bounded by scaling the partition count with the data volume."""

from __future__ import annotations

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import SparkSession

from quartier.toolkit.joins import get_shuffle_partition_count
from quartier.toolkit.session import settings

# Config key and default for the target number of rows per sort or aggregation task.
ROWS_SETTING = "spark.quartier.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Kept small because narrow rows take tens of times their compressed size in a sort buffer or hash table.
_BYTES_PER_TASK = "8m"


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def limit_task_size(spark: SparkSession, n_rows: int) -> AbstractContextManager[None]:
    """Temporarily size scan and shuffle partitions for sorting or aggregating up to ``n_rows`` narrow rows."""
    return settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                max(
                    get_shuffle_partition_count(spark),
                    ceil(n_rows / get_rows_per_task(spark)),
                )
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": _BYTES_PER_TASK,
            "spark.sql.files.maxPartitionBytes": _BYTES_PER_TASK,
        },
    )
