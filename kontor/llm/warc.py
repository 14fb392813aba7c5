"""A content-addressed WARC archive: each payload stored once, each record's header exactly.

An archive is a folder with two tables. ``payloads`` holds every distinct payload under its SHA-256
digest. ``records`` holds the header of each record, byte for byte, and the digest of its payload.
Records are put together again by a join, which checks each payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import tables
from kontor.session import run_folder

_BASE32_HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD_ID = "urn:page:"


def sha1_base32(data: Column) -> Column:
    """SHA-1 of binary data in base 32, as WARC digests are written."""
    digits = F.sha1(data)
    # Five hexadecimal digits are four digits in base 32.
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), _BASE32_HEX, _BASE32)


def _header(kind: Column, page_id: Column, url: Column, refers_to: Column, digest: Column, size: Column) -> Column:
    """Header lines of a record, ending with an empty line. Missing fields have no line."""
    def line(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    def record(number: Column) -> Column:
        return F.concat(F.lit(f"<{_RECORD_ID}"), number.cast("string"), F.lit(">"))

    # A line break in an address would end its header line.
    address = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", record(page_id)),
        line("WARC-Refers-To", record(refers_to)), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        line("Content-Length", size.cast("string")), line("WARC-Target-URI", address), F.lit("\r\n")).cast("binary")


def write_archive(pages: DataFrame, path: str, smallest_shared: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to a new archive at ``path``.

    Of records with equal payloads of at least ``smallest_shared`` bytes, the one with the largest
    page_id is the response and the others are revisits that refer to it; of equal page_ids one is
    chosen. Smaller payloads are responses. A NULL html is an empty payload, and a NULL page_id
    counts as the smallest. Other columns are left out.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    parts = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    # Copies meet within each task before the exchange, so a payload on many pages moves few times.
    parts.groupBy("sha256").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")

    slim = tables.saved(parts.select(
        "page_id", "url", "sha256", F.octet_length("payload").cast("long").alias("size"),
        sha1_base32(F.col("payload")).alias("digest"), F.monotonically_increasing_id().alias("row")), "warc-records")
    latest = slim.groupBy("sha256").agg(F.max(F.struct("page_id", "row")).alias("latest"))
    again = (F.col("size") >= smallest_shared) & (F.col("row") != F.col("latest.row"))
    slim.join(latest, "sha256").select("sha256", _header(
        F.when(again, "revisit").otherwise("response"), F.col("page_id"), F.col("url"),
        F.when(again, F.col("latest.page_id")), F.col("digest"), F.col("size")).alias("header")) \
        .write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive: ``header`` and ``payload`` as written, both binary.

    A payload that does not match its digest stops the read with an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    checked = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match digest "), F.col("sha256"))).cast("binary"))
    return spark.read.parquet(f"{path}/records").join(
        payloads.select("sha256", checked.alias("payload")), "sha256").select("header", "payload")


def header_field(name: str) -> Column:
    """A field of ``header``, or NULL where the record has no such line."""
    value = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record."""
    path = run_folder(spark, "warc")
    write_archive(tables.read(spark, tables_dir, "pages"), path)

    def number(name: str) -> Column:
        return F.regexp_extract(header_field(name), rf"^<{_RECORD_ID}(-?\d+)>$", 1).try_cast("long")

    return read_archive(spark, path).select(
        number("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"), header_field("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"))
