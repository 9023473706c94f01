"""Message topics as DataFrames.

A topic is read either from a Kafka broker (Spark's ``kafka`` source) or, for
local runs and replays, from a folder of Parquet files that hold the same
envelope columns as the Kafka source: ``key, value, topic, partition,
offset, timestamp, timestampType``.  Everything downstream of the reader is
identical for both.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakepipe.functions.json import decode_message, encode_record, message_text, number_as_written

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_KEY = ["topic", "partition", "offset"]

# Text limits of the ingest table: name varchar(100), address varchar(500).
NAME_MAX_CHARS = 100
ADDRESS_MAX_CHARS = 500


@dataclass
class TopicSource:
    """Where a topic lives.

    ``bootstrap_servers`` set: a Kafka topic (``options`` carries SASL and
    other ``kafka.*`` settings from the caller).  Otherwise ``path`` is a
    folder of envelope Parquet files; ``glob`` narrows the files read.
    """
    path: str | None = None
    glob: str | None = None
    bootstrap_servers: str | None = None
    topic: str | None = None
    options: dict = field(default_factory=dict)
    # Micro-batch size caps: the first batch of a long topic read from the
    # earliest offset would otherwise hold the whole history.
    max_files_per_trigger: int | None = 1000
    max_offsets_per_trigger: int | None = 10_000_000

    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def kafka_options(self) -> dict:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers,
                "subscribe": self.topic, "startingOffsets": "earliest"}
        opts.update(self.options)
        return opts


def starting_offsets_json(marks: DataFrame, partitions: dict[str, int] | None = None) -> str:
    """Kafka ``startingOffsets`` that resume after each partition's mark.

    ``marks`` has one row per topic partition (``topic, partition, mark``),
    so collecting it is metadata-sized.  Kafka's batch reader needs every
    partition listed: ``partitions`` gives each topic's partition count, and
    partitions without a mark start from the earliest offset (-2).
    """
    import json
    out: dict = {}
    for topic, count in (partitions or {}).items():
        out[topic] = {str(p): -2 for p in range(count)}
    for row in marks.collect():
        out.setdefault(row["topic"], {})[str(row["partition"])] = int(row["mark"]) + 1
    return json.dumps(out, sort_keys=True)


def read_topic(spark: SparkSession, source: TopicSource,
               starting_offsets: str | None = None) -> DataFrame:
    """What is on the topic now, as a bounded DataFrame.

    For a Kafka source, ``starting_offsets`` (e.g. from
    ``starting_offsets_json``) makes the read begin after the saved marks,
    so already consumed offsets are never fetched from the broker.
    """
    if source.is_kafka():
        opts = source.kafka_options()
        opts.setdefault("endingOffsets", "latest")
        if starting_offsets is not None:
            opts["startingOffsets"] = starting_offsets
        return spark.read.format("kafka").options(**opts).load()
    reader = spark.read.schema(TOPIC_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.parquet(source.path)


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as a streaming DataFrame, from the earliest offset."""
    if source.is_kafka():
        reader = spark.readStream.format("kafka").options(**source.kafka_options())
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", source.max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    return reader.parquet(source.path)


def decode_ingest(messages: DataFrame, keep: list[str] | tuple = (),
                  wide: bool = False) -> DataFrame:
    """``keep`` columns plus ``id, name, address, amount`` decoded from ``value``.

    A value that is NULL, not UTF-8 or not exactly one JSON object gives four NULLs.
    """
    parsed = messages.select(*keep, message_text("value").alias("_text"))
    parsed = parsed.select(*keep, "_text", decode_message(F.col("_text"), wide).alias("_m"))
    return parsed.select(*keep, "_m.id", text_field("_m.name", "_text", "name").alias("name"),
                         text_field("_m.address", "_text", "address").alias("address"),
                         "_m.amount")


# A text field read from JSON that looks like an object, array, boolean or number
# is checked against the message's own JSON types (rarely needed, so the
# extra parse only runs for such values).
_NOT_TEXT_LOOK = r"^(\{|\[|true$|false$|-?[0-9][0-9.eE+\-]*$)"


def text_field(decoded: str, text: str, name: str):
    """The decoded text field: a string as it is, a number as the message spells it, else NULL.

    ``from_json`` renders an object, array or boolean given for a string
    field as its JSON text; the decode rule treats those as mismatched.  The
    message is parsed again only for values that look like that: the check
    sits in a CASE branch, which Spark evaluates lazily and does not hoist.
    """
    value = F.col(decoded)
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col(text)),
                                                 f"$.{name}", "variant"))
    number = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    checked = F.when(kind == "STRING", value).when(number, number_as_written(text, name))
    return F.when(value.rlike(_NOT_TEXT_LOOK), checked).otherwise(value)


def within_text_limits(name="name", address="address"):
    """True when the text fits the table's varchar limits (NULL fits)."""
    n = F.col(name) if isinstance(name, str) else name
    a = F.col(address) if isinstance(address, str) else address
    return (F.coalesce(F.length(n) <= NAME_MAX_CHARS, F.lit(True))
            & F.coalesce(F.length(a) <= ADDRESS_MAX_CHARS, F.lit(True)))


def to_ingest_rows(messages: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Decoded messages fitted to the ingest table: 64-bit integers."""
    decoded = decode_ingest(messages, keep)
    return decoded.select(*keep,
                          F.col("id").cast("bigint").alias("id"),
                          "name", "address",
                          F.col("amount").cast("bigint").alias("amount"))


def numbered_messages(records: DataFrame, topic: str, partitions: int, row: str = "_row",
                      at=None) -> DataFrame:
    """Records as topic messages spread over ``partitions`` by row number.

    Row r goes to partition ``r % partitions`` at offset ``r // partitions``,
    so offsets are dense and rising in every partition.
    """
    r = F.col(row)
    return records.select(
            F.lit(None).cast("binary").alias("key"),
            encode_record(*[F.col(c) for c in records.columns if c != row]).alias("value"),
            F.lit(topic).alias("topic"),
            F.pmod(r, F.lit(partitions)).cast("int").alias("partition"),
            F.floor(r / F.lit(partitions)).cast("bigint").alias("offset"),
            (at if at is not None else F.current_timestamp()).alias("timestamp"),
            F.lit(0).alias("timestampType"))


def publish(messages: DataFrame, source: TopicSource) -> None:
    """Append envelope rows to a topic: Kafka sink or a folder topic."""
    if source.is_kafka():
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", source.bootstrap_servers)
         .option("topic", source.topic).options(**source.options).save())
    else:
        messages.write.mode("append").parquet(source.path)
