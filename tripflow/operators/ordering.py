"""Global sorting and row numbering without moving all rows to a single partition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from tripflow.staging import checkpoint, stage_if_large


def sort_with_row_number(df: DataFrame, *order: str) -> DataFrame:
    """Sort ascending by `order` and add `place`, a consecutive row number starting at 1.

    Rows are numbered within each range partition, then offset by the preceding partitions' sizes.
    """
    id_exprs = (
        "spark_partition_id() AS _partition",
        "monotonically_increasing_id() AS _serial",
    )
    sorted_df = checkpoint(
        stage_if_large(df).orderBy(*order).selectExpr("*", *id_exprs)
    )
    partition_stats = (
        sorted_df.groupBy("_partition")
        .agg(count("*").alias("size"), F.min("_serial").alias("first_serial"))
        .toArrow()
        .sort_by("_partition")
    )
    sizes = partition_stats["size"].to_numpy()
    offsets = np.cumsum(sizes) - sizes + 1 - partition_stats["first_serial"].to_numpy()
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_partition": partition_stats["_partition"], "_shift": offsets})
    )
    return sorted_df.join(broadcast(offsets_df), "_partition").selectExpr(
        "_serial + _shift AS place", *df.columns
    )
