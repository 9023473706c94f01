"""Seeded, distributed generators of flow records and ingest records.

Every value is a hash of (seed, row number, field number), so the output is
the same for any partition count and any number of executors, and a
generator of a billion rows is one narrow ``spark.range`` job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.sources.flow_csv import FLOW_NAMES

# Constant text fields of generated flow records: data_string1 to data_string4.
FLOW_DATA_STRING_1 = "probe-a.example.org"
FLOW_DATA_STRING_2 = "probe-b.example.org"
FLOW_DATA_STRING_3 = "generated"
FLOW_DATA_STRING_4 = "sink.example.org"

# A header line shorter than the rows below it: readers skip line 1 whatever it
# holds and bind the 27 fields by position.
FLOW_SHORT_HEADER = [f"field {number}" for number in range(1, 21)]

FIRST_TIMESTAMP = 20210101010101
LAST_TIMESTAMP = 20211231235959


def _h(seed: int, field: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("id"), F.lit(field))


def _uniform(seed: int, field: int, lo: int, hi: int) -> Column:
    """Integer in [lo, hi] from the row's hash (hi - lo < 2^62)."""
    return F.pmod(_h(seed, field), F.lit(hi - lo + 1)) + F.lit(lo)


def _uint64(seed: int, field: int) -> Column:
    """Integer in [0, 2^64 - 1] as decimal(20,0), from two 32-bit draws."""
    hi = _uniform(seed, field, 0, 2 ** 32 - 1).cast("decimal(20,0)")
    lo = _uniform(seed, field + 1000, 0, 2 ** 32 - 1).cast("decimal(20,0)")
    return (hi * F.lit(2 ** 32).cast("decimal(20,0)") + lo).cast("decimal(20,0)")


def _ipv4(seed: int, field: int) -> Column:
    return F.concat_ws(".", *[_uniform(seed, field * 10 + k, 0, 255).cast("string") for k in range(4)])


def flow_records(spark: SparkSession, n: int, seed: int = 0,
                 partitions: int | None = None, with_row: bool = False) -> DataFrame:
    """``n`` flow records with the 27 flow columns (uint64 as decimal(20,0)).

    ``with_row`` adds ``_row``, the record's 0-based number.
    """
    rows = spark.range(0, n, 1, partitions)

    def u16(field: int) -> Column:
        return _uniform(seed, field, 0, 65535).cast("int")

    cols = {
        "timestamp": _uniform(seed, 1, FIRST_TIMESTAMP, LAST_TIMESTAMP).cast("string"),
        "id_uint16": u16(2),
        "id_string": F.lpad(F.pmod(_h(seed, 3), F.lit(10 ** 18)).cast("string"), 18, "0"),
        "ip_string1": _ipv4(seed, 4),
        "port_uint16": u16(5),
        "ip_string2": _ipv4(seed, 6),
        "port_uint16_2": u16(7),
        "num_uint16_1": u16(8),
        "num_uint16_2": u16(9),
        "num_uint16_3": u16(10),
        "num_uint16_4": u16(11),
        "data_string1": F.lit(FLOW_DATA_STRING_1),
        "data_string2": F.lit(FLOW_DATA_STRING_2),
        "numeric_uint16": u16(14),
        "time_usec_uint64": _uint64(seed, 15),
        "timestamp_uint64": _uint64(seed, 16),
        "flags_uint16": u16(17),
        "one_or_zero_uint8": _uniform(seed, 18, 0, 1).cast("int"),
        "response_code_uint16": u16(19),
        "data_string3": F.lit(FLOW_DATA_STRING_3),
        "numeric_uint8": _uniform(seed, 21, 0, 255).cast("int"),
        "data_length_bytes_uint16": u16(22),
        "numeric_uint16_2": u16(23),
        "time_seconds_uint16": u16(24),
        "data_string4": F.lit(FLOW_DATA_STRING_4),
        "one_or_zero_uint8_2": _uniform(seed, 26, 0, 1).cast("int"),
        "flag_uint16": u16(27),
    }
    extra = [F.col("id").alias("_row")] if with_row else []
    return rows.select(*[cols[name].alias(name) for name in FLOW_NAMES], *extra)


def as_csv_lines(records: DataFrame, file_name: str, header: list[str] | None = None) -> DataFrame:
    """Records rendered as ``(file_name, line_no, line)`` CSV lines of one file.

    Line 1 is the header; record ``_row`` (a 0-based row number column the
    records carry, e.g. the generator's range id) becomes line ``_row + 2``.
    """
    header = header if header is not None else FLOW_SHORT_HEADER
    spark = records.sparkSession
    head = spark.createDataFrame([(file_name, 1, ",".join(header))],
                                 "file_name string, line_no bigint, line string")
    body = records.select(F.lit(file_name).alias("file_name"),
                          (F.col("_row") + 2).cast("bigint").alias("line_no"),
                          F.concat_ws(",", *[F.col(f"`{c}`").cast("string")
                                            for c in records.columns if c != "_row"]).alias("line"))
    return head.unionByName(body)


# Word lists for generated person names and addresses (invented here).
FIRST_NAMES = ["Ada", "Bela", "Chidi", "Dana", "Emil", "Farah", "Goran", "Hana", "Ines", "Jonas",
               "Kiri", "Lena", "Mateo", "Nadia", "Omar", "Priya", "Quinn", "Rosa", "Sven", "Tomoko"]
LAST_NAMES = ["Abara", "Berg", "Castillo", "Dimitrov", "Eze", "Fischer", "Garcia", "Haddad",
              "Ivanova", "Jensen", "Kowalski", "Lindqvist", "Moreau", "Nakamura", "Okafor",
              "Petrov", "Rossi", "Silva", "Tanaka", "Varga"]
STREETS = ["Oak", "Mill", "Harbor", "Station", "Cedar", "Bridge", "Market", "Lake", "Hill", "Park"]
STREET_KINDS = ["Street", "Avenue", "Road", "Lane", "Way"]
CITIES = ["Northport", "Eastfield", "Westbrook", "Southvale", "Riverton", "Lakeside"]


def _pick(words: list[str], seed: int, field: int) -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (_uniform(seed, field, 0, len(words) - 1) + 1).cast("int"))


def ingest_records(spark: SparkSession, n: int, seed: int = 0, batch_size: int = 100,
                   partitions: int | None = None, with_row: bool = False) -> DataFrame:
    """``n`` ingest records ``(id, name, address, amount)`` in producer batches.

    ``id`` is the index within the batch plus 1..100000, so ids repeat;
    ``amount`` is 1..1000000; ``address`` holds a newline.
    """
    rows = spark.range(0, n, 1, partitions)
    index = F.pmod(F.col("id"), F.lit(batch_size))
    extra = [F.col("id").alias("_row")] if with_row else []
    address = F.concat(_uniform(seed, 5, 1, 999).cast("string"), F.lit(" "),
                       _pick(STREETS, seed, 6), F.lit(" "), _pick(STREET_KINDS, seed, 7),
                       F.lit("\n"), _pick(CITIES, seed, 8), F.lit(", "),
                       F.lpad(_uniform(seed, 9, 0, 99999).cast("string"), 5, "0"))
    return rows.select(
        (index + _uniform(seed, 1, 1, 100000)).cast("int").alias("id"),
        F.concat_ws(" ", _pick(FIRST_NAMES, seed, 2), _pick(LAST_NAMES, seed, 3)).alias("name"),
        address.alias("address"),
        _uniform(seed, 4, 1, 1000000).cast("int").alias("amount"), *extra)
