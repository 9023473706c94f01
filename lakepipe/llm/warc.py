"""Web archives (WARC 1.1) without repeated payloads.

Records with equal payloads are found from their headers alone: digest, length
and id are shuffled by digest, the payload stays where it is.  The largest
id keeps its payload as a ``response``; the others become ``revisit`` records
that refer to it.  Fresh headers are written for both.

Records are written by Spark's text writer and read back by its text reader, so
archives can lie in any store and be split among tasks.  Every record begins with the
version line and the archive's own ``WARC-Warcinfo-ID``; that pair of lines
cannot occur in a payload and marks where records start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.session import work_dir

CRLF = "\r\n"
LEAST_REVISIT_BYTES = 1000


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def _record_start(archive: str) -> str:
    return f"WARC/1.1{CRLF}WARC-Warcinfo-ID: <urn:uuid:{archive}>{CRLF}"


def _with_digest(pages: DataFrame) -> DataFrame:
    payload = F.coalesce("html", F.lit(""))
    return pages.select("page_id", "url", payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha1(payload.cast("binary")).alias("payload_digest"))


def resolve_revisits(records: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the record that holds the payload, NULL for that record itself.

    ``records`` has ``page_id, payload_digest, payload_bytes``.  Payloads under
    ``least_bytes`` are never shared.  Repeated rows with the holding id all hold
    the payload; rows without an id refer to one that has one.
    """
    repeated = (records.where(F.col("payload_bytes") >= least_bytes)
                .groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    revisits = F.col("page_id").isNull() | (F.col("page_id") < F.col("holder"))
    return (records.join(repeated, "payload_digest", "left")
            .withColumn("refers_to", F.when(revisits, F.col("holder"))).drop("holder"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_REVISIT_BYTES) -> str:
    """Write one record per row of ``pages`` (``page_id, url, html``) as gzip text parts.

    Returns the archive's id, which ``read_archives`` needs.  A NULL ``html`` is an empty
    payload; white space and control characters in a URL are percent-encoded.
    """
    archive = str(uuid.uuid4())
    records = resolve_revisits(_with_digest(pages), least_bytes)
    revisit = F.col("refers_to").isNotNull()
    name = f"<urn:x-page:{archive}:"
    response = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
                              "Content-Length: "), "payload_bytes", F.lit(CRLF * 2))
    block = F.concat(response, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    url = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        "url", "\r", "%0D"), "\n", "%0A"), r"[\x00-\x20]", "%20")
    header = F.concat(
        F.lit(_record_start(archive)),
        _field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", F.concat(F.lit(name), F.coalesce(F.col("page_id").cast("string"),
                                                                  F.lit("")), F.lit(">"))),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", url),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("WARC-Refers-To", F.concat(F.lit(name), F.col("refers_to").cast("string"), F.lit(">"))),
        _field("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length("block").cast("string")))
    (records.withColumn("block", block)
     .select(F.concat(header, F.lit(CRLF), "block").alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").text(folder))
    return archive


def read_archives(spark: SparkSession, folder: str, archive: str) -> DataFrame:
    """Records of an archive: ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload`` (binary, NULL for revisits).

    Length and digest of a response are taken from the payload as read; those of
    a revisit, which has none, from its headers.
    """
    raw = (spark.read.option("lineSep", _record_start(archive)).text(folder)
           .where("length(value) > 0"))
    header_end = F.instr("value", CRLF * 2)
    parts = raw.select(F.substring(F.col("value"), F.lit(1), header_end + 1).alias("header"),
                       F.substring(F.col("value"), header_end + 4, F.length("value")).alias("rest"))

    def field(name: str, value: str = "(.*?)") -> Column:
        found = F.regexp_extract("header", f"(?m)^{name}: {value}$", 1)
        return F.when(found != "", found)

    http_end = F.instr("rest", CRLF * 2)
    records = parts.select(
        field("WARC-Record-ID", "<urn:x-page:[^:]*:(.*)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:x-page:[^:]*:(.*)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:(.*?)").alias("stated_digest"),
        F.regexp_extract(F.substring(F.col("rest"), F.lit(1), http_end + 1),
                         "Content-Length: ([0-9]+)", 1).cast("long").alias("stated_bytes"),
        # After the block come the two line ends that close a record.
        F.substring(F.col("rest"), http_end + 4, F.length("rest") - http_end - 7).alias("payload"))
    holds = F.col("record_type") == "response"
    return records.select(
        "page_id", "url", "record_type", "refers_to",
        F.when(holds, F.octet_length("payload")).otherwise(F.col("stated_bytes"))
        .cast("long").alias("payload_bytes"),
        F.when(holds, F.sha1(F.col("payload").cast("binary"))).otherwise(F.col("stated_digest"))
        .alias("payload_digest"),
        F.when(holds, F.col("payload").cast("binary")).alias("payload"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as deduplicated archives in the work folder and read them back."""
    folder = work_dir(pages.sparkSession, "archives")
    archive = write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
