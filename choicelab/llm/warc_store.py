"""A content-addressed web archive.

Every page becomes a WARC record. The archive keeps two tables: ``payloads``
stores each distinct payload once under its SHA-256 digest, and ``headers``
keeps the exact header bytes of every record with the digest of its payload.
The first page with a payload is a ``response`` record; later ones are
``revisit`` records that refer to it. Joining the tables gives back the
original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.session import write_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BREAK = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hexadecimal digits give four characters."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` into the tables below ``folder``.

    A null html is an empty payload; a null url leaves out the target URI. Of
    equal payloads, the page with the smallest id is the response (a null id
    comes last); a row that repeats that id is a response as well. ``date`` is
    the capture time written into the headers. Other columns are ignored. An
    empty table writes an empty archive. ``folder`` must be new.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id")
    # One digest per page and payload length; the bytes themselves are not shuffled here.
    marks = write_table(
        rows.select("page_id", "url", "sha256", F.octet_length("payload").alias("n_bytes"),
                    base32_sha1(F.col("payload")).alias("sha1")), f"{folder}/marks")
    # Stored, so that adaptive execution can split a payload that very many pages have.
    owners = write_table(marks.groupBy("sha256").agg(F.min(order)["page_id"].alias("owner")), f"{folder}/owners")

    described = marks.join(owners, "sha256")
    first = F.col("page_id").eqNullSafe(F.col("owner"))
    lines = F.concat_ws(
        BREAK, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(first, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\\r\\n]", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(~first, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("owner")))),
        F.when(~first, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("Content-Length: "), F.when(first, F.col("n_bytes")).otherwise(F.lit(0))))
    described.select("sha256", F.encode(F.concat(lines, F.lit(BREAK * 2)), "UTF-8").alias("header")
                     ).write.parquet(f"{folder}/headers")

    # Copies are dropped before the shuffle as well as after it.
    (rows.groupBy("sha256").agg(F.first("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Original records: exact ``header`` bytes, the full ``payload``, and whether it is intact.

    ``intact`` compares the stored bytes with the digest they are stored under.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").withColumn(
        "intact", F.sha2("payload", 256) == F.col("sha256"))
    return spark.read.parquet(f"{folder}/headers").join(payloads, "sha256")


def header_field(header: Column, name: str) -> Column:
    """Value of a header line, null where the record has none."""
    text = F.decode(header, "UTF-8")
    value = F.regexp_extract(text, f"(?m)^{name}: ([^\\r\\n]*)", 1)
    return F.when(value != "", value)


def record_bytes(header: Column, payload: Column) -> Column:
    """The record as it stands in a WARC file; a revisit has no block of its own."""
    block = F.when(header_field(header, "WARC-Type") == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(header, block, F.lit((BREAK * 2).encode()))


def describe_records(records: DataFrame, id_type: str = "long") -> DataFrame:
    """One row per record, with every value taken from the stored bytes."""
    def page(field: str) -> Column:
        return F.regexp_extract(header_field(F.col("header"), field), "<urn:page:(.*)>", 1)

    refers = page("WARC-Refers-To")
    own = page("WARC-Record-ID")
    return records.select(
        F.when(own != "none", own).cast(id_type).alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field(F.col("header"), "WARC-Type").alias("record_type"),
        F.when(refers != "none", refers).cast(id_type).alias("refers_to"),
        "intact")
