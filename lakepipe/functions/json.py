"""JSON decoding and encoding of message values and model replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one ingest message, bound by name.  32-bit integers as the
# producer declares them; name and address are free text.
INGEST_MESSAGE_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("amount", T.IntegerType()),
])

# The same fields read as 64-bit integers (batch consumer).
INGEST_MESSAGE_SCHEMA_WIDE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("amount", T.LongType()),
])

# Every field as raw text plus the corrupt-record column: used to tell a
# malformed message from a well-formed one with a mistyped field.
_RAW_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in INGEST_MESSAGE_SCHEMA.fields]
    + [T.StructField("_corrupt", T.StringType())])


# Standard JSON only: Spark's reader would otherwise accept single-quoted
# strings and NaN/Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# An object without a '}' before its last character cannot be followed by more text.
_FLAT_OBJECT = r"^[^}]*\}[ \t\r\n]*$"

# White space, punctuation, words and whole strings up to a number, then the number.
_NEXT_NUMBER = r'''\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'''


def message_text(value) -> Column:
    """Bytes that are UTF-8 and hold one JSON value and nothing after it, as text; others give NULL.

    Spark's parsers stop after the first value.  Text behind it breaks either a list or an
    object that is built around it; messages with one closing brace at their end skip that test.
    """
    text = F.when(F.is_valid_utf8(_col(value)), _col(value).cast("string"))
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(text.rlike(_FLAT_OBJECT), text).when(alone, text)


def number_as_written(text, name: str) -> Column:
    """The number at field ``name`` exactly as the message spells it (parsers would turn 1.50 into 1.5)."""
    quoted = F.regexp_replace(_col(text), _NEXT_NUMBER, '$1"$2"')
    return F.from_json(quoted, f"`{name}` string", STRICT_JSON)[name]


def decode_message(value, wide: bool = False) -> Column:
    """Parse a message value (bytes or text) into the ingest struct.

    A field that is missing, null or of the wrong JSON type is NULL; a value
    that is NULL or not a JSON object gives a struct of NULLs, and the row is
    kept.  Text fields take a JSON number as its text.
    """
    schema = INGEST_MESSAGE_SCHEMA_WIDE if wide else INGEST_MESSAGE_SCHEMA
    text = _col(value).cast("string")
    # A NULL struct (empty input) reads as NULL in every field.
    return F.from_json(text, schema.simpleString(), STRICT_JSON)


def raw_message_fields(value) -> Column:
    """All four fields as raw JSON text, plus ``_corrupt`` for bad records."""
    return F.from_json(_col(value).cast("string"), _RAW_SCHEMA,
                       {"columnNameOfCorruptRecord": "_corrupt", **STRICT_JSON})


def encode_record(*cols) -> Column:
    """A record as UTF-8 JSON bytes, keeping NULL fields as JSON null."""
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")


def parse_json_or_null(text) -> Column:
    """Text as a VARIANT; NULL for NULL, empty or invalid JSON."""
    return F.try_parse_json(_col(text))


def json_string_at(variant, path: str) -> Column:
    """The string at ``path`` of a VARIANT document, else NULL.

    Numbers, objects, arrays, booleans and JSON null at the path all give
    NULL, so a reply that holds the wrong shape is treated as missing.
    """
    node = F.try_variant_get(_col(variant), path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING",
                  F.try_variant_get(node, "$", "string"))
