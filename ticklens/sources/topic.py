"""The tick topic: Kafka source and sink, plus a file-backed replay of a topic.

In production the scorer subscribes to Kafka. The same records can be
archived as Parquet (the ``tick_messages`` table) and replayed as a file
stream whose micro-batches follow broker time, which is how jobs are re-run
and tested without a broker. Both paths yield the table layout:
kafka_partition, msg_offset, msg_key, value, broker_ts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])


def kafka_source_options(servers: str, topic: str, starting: str = "earliest",
                         fail_on_data_loss: bool = False,
                         group_id: str | None = None) -> dict[str, str]:
    """Options of the scorer's subscription: from the earliest offsets, tolerating lost ones."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting, "failOnDataLoss": str(fail_on_data_loss).lower()}
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def from_kafka_layout(df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to the table layout."""
    return df.select(F.col("offset").alias("msg_offset"),
                     F.col("partition").alias("kafka_partition"),
                     F.col("key").alias("msg_key"), "value",
                     F.col("timestamp").alias("broker_ts"))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      max_records: int = 1_000_000, **options) -> DataFrame:
    """Subscribe to the topic as a stream (needs the spark-sql-kafka package).

    A micro-batch takes at most ``max_records``, so a backlog arrives in
    pieces that fit the memory of the scorer's workers.
    """
    opts = kafka_source_options(servers, topic, **options) | {"maxOffsetsPerTrigger": str(max_records)}
    return from_kafka_layout(spark.readStream.format("kafka").options(**opts).load())


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish one un-keyed message per row of ``messages`` (column ``value``)."""
    (messages.select(F.lit(None).cast("binary").alias("key"), F.col("value"))
     .write.format("kafka").options(**kafka_sink_options(servers, topic)).save())


def read_file_topic_stream(spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA,
                           files_per_trigger: int | None = 1) -> DataFrame:
    """Replay an archived topic as a stream, ``files_per_trigger`` files (None: all new ones) per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def console_sink(stream: DataFrame, truncate: bool = False):
    """Print each micro-batch of a stream (a connectivity check)."""
    return (stream.writeStream.format("console").outputMode("append")
            .option("truncate", str(truncate).lower()).start())


def replay_ranges(df: DataFrame, column: str, parts: int = 4, period: int = 1) -> list[DataFrame]:
    """Cut ``df`` into ``parts`` ascending ranges of an integer or timestamp column.

    Bounds are whole multiples of ``period`` (microseconds for a timestamp),
    so no period is split. The conditions compare the bare column with
    constants, which lets a Parquet scan skip what lies outside a range.
    """
    is_time = isinstance(df.schema[column].dataType, T.TimestampType)
    axis = F.unix_micros(column) if is_time else F.col(column)
    low, high = df.agg(F.min(axis), F.max(axis)).first()
    if low is None:
        return [df]
    first = low // period
    step = (high // period - first) // parts + 1

    def bound(k: int):
        value = F.lit((first + k * step) * period)
        return F.timestamp_micros(value) if is_time else value

    return [df.where((F.col(column) >= bound(k)) & (F.col(column) < bound(k + 1))) for k in range(parts)]
