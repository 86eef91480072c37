"""The play-log stream: Kafka topics in production, folders of files in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simrec.config import LOG_TOPICS
from simrec.sources.tables import PLAY_LOG_SCHEMA, SDK_REPORT_SCHEMA

# The columns of a Kafka record as the Kafka source delivers them.
KAFKA_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


def from_kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows to ``topic, kafka_partition, kafka_offset, kafka_ts, line``."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in KAFKA_RECORD_SCHEMA.fields]
    typed = raw.select(*cols)
    return typed.select("topic", F.col("partition").alias("kafka_partition"),
                        F.col("offset").alias("kafka_offset"),
                        F.col("timestamp").alias("kafka_ts"),
                        F.col("value").cast("string").alias("line"))


def read_log_stream(spark: SparkSession, path: str | None = None, *,
                    kafka_servers: str | None = None, topics: tuple[str, ...] = LOG_TOPICS,
                    max_files_per_trigger: int | None = None,
                    path_glob: str | None = None,
                    kafka_options: dict | None = None) -> DataFrame:
    """Subscribe to the Android and iPhone play-log topics as one stream.

    With ``kafka_servers`` the Kafka source is used, starting from the
    earliest retained offset on the first run (later runs resume from the
    checkpoint).  Otherwise ``path`` is a folder of Parquet record batches
    with the raw table's schema (``path_glob`` picks files by name).  Only
    records of ``topics`` pass.
    """
    if kafka_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_servers)
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "true"))
        for key, value in (kafka_options or {}).items():
            reader = reader.option(key, value)
        records = from_kafka_records(reader.load())
    else:
        if path is None:
            raise ValueError("give either a path or kafka_servers")
        reader = spark.readStream.schema(PLAY_LOG_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if path_glob:
            reader = reader.option("pathGlobFilter", path_glob)
        records = reader.parquet(path)
    return records.where(F.col("topic").isin(*topics))


def read_report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """SDK reports as a stream of Parquet files with the raw table's schema."""
    reader = spark.readStream.schema(SDK_REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
