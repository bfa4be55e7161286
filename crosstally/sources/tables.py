"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from crosstally.schemas import TABLE_SCHEMAS
from crosstally.session import configure

BATCH_BYTES = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def create_stream_reader(
    spark: SparkSession, schema: StructType | str, batch_bytes: int | None = BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader limited to ``batch_bytes`` per trigger (``None`` for no limit)."""
    reader = spark.readStream.schema(schema)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
