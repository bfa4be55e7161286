"""Preview the data loss a partition overwrite would cause."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from crosstally.functions.fields import empty_as_null
from crosstally.schemas import SILVER_PARTITION_COLUMNS
from crosstally.support.frames import join_null_safe


def preview_overwrite_losses(silver: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count the stored rows that would be lost, per run and overwritten partition.

    A stored row is retained if the run has the same id in that partition. Stored rows are
    pre-aggregated by id so that duplicate ids cannot fan out the join.
    """
    partition_keys = list(SILVER_PARTITION_COLUMNS)
    stored, incoming = (
        df.withColumn("source_system", empty_as_null("source_system"))
        for df in (silver, cleaned)
    )
    partition_counts = stored.groupBy(*partition_keys).agg(
        count("*").alias("stored_rows")
    )
    id_counts = (
        stored.filter("event_id IS NOT NULL")
        .groupBy("event_id", *partition_keys)
        .count()
    )
    per_run = (
        join_null_safe(incoming, id_counts, ["event_id", *partition_keys], "left")
        .groupBy("execution_date", *partition_keys)
        .agg(count("*").alias("incoming_rows"), F.sum("count").alias("surviving_rows"))
    )
    return join_null_safe(per_run, partition_counts, partition_keys).select(
        "execution_date",
        *partition_keys,
        "incoming_rows",
        "stored_rows",
        (col("stored_rows") - zeroifnull("surviving_rows")).alias("lost_rows"),
    )
