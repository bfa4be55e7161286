"""Readers for the input tables of the corpus queries."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.session import configure, get_unset_defaults
from crosstally.support.sizing import spread

# Keep batches small: executors hold several off-heap copies, and tasks use much smaller chunks.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a session for the corpus operators without overriding user tuning."""
    for key, value in get_unset_defaults(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(key, value)
    return configure(spark)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` without enforcing a schema."""
    return configure_session(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning across all cores if it is too small for a parallel scan."""
    return spread(read(spark, data_dir, "documents"))
