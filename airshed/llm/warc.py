"""A content-addressed archive of web pages as WARC records.

``payloads`` holds every distinct payload once, under its SHA-256; ``records`` holds the
exact header of each record. A payload's first page is a response, later pages
with the same payload are revisits that refer to it. Reading checks every
payload against its digest and joins it back to its records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_HTTP = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 as archives write it: upper-case base 32, without a prefix."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), _DIGITS, _BASE32)


def _uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _field(header: Column, pattern: str) -> Column:
    """A header line's value, or null."""
    found = F.regexp_extract(header, f"(?md)^{pattern}\\r$", 1)
    return F.when(found != "", found)


@dataclass
class Archive:
    """The tables of an archive below ``path``, a folder that all executors share."""

    spark: SparkSession
    path: str

    def _write(self, df: DataFrame, table: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{self.path}/{table}")
        return self.table(table)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def write(self, pages: DataFrame, captured_at: str = "2000-01-01T00:00:00Z") -> None:
        """Archive ``page_id, url, html`` as records of the time ``captured_at``.

        A null html is an empty payload and a null url an empty target. Of the pages
        with one payload, that with the smallest page_id is the response; rows
        that repeat it are responses too. Pages without an id come last.
        """
        rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                            F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
        rows = rows.withColumn("digest", F.sha2("payload", 256))
        index = self._write(rows.select("page_id", "url", "digest", base32_sha1(F.col("payload")).alias("sha1"),
                                        F.octet_length("payload").alias("bytes")), "index")
        first = self._write(index.groupBy("digest").agg(F.min("page_id").alias("first_id")), "first")
        # A payload is taken from its response's own row, so that its copies stay where they are.
        page = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page")
        chosen = first.select("digest", F.coalesce(F.col("first_id").cast("string"), F.lit("")).alias("page"))
        self._write(rows.select("digest", page, "payload").join(chosen, ["page", "digest"])
                    .dropDuplicates(["page", "digest"]).select("digest", "payload"), "payloads")

        revisit = ~F.col("page_id").eqNullSafe(F.col("first_id"))
        target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
        length = F.when(revisit, len(_HTTP)).otherwise(F.col("bytes") + len(_HTTP))
        header = F.concat(
            F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
            F.lit(f"{CRLF}WARC-Record-ID: "), _uri(F.col("page_id")),
            F.lit(f"{CRLF}WARC-Target-URI: "), target,
            F.lit(f"{CRLF}WARC-Date: {captured_at}{CRLF}WARC-Payload-Digest: sha1:"), F.col("sha1"),
            F.when(revisit, F.concat(
                F.lit(f"{CRLF}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                      f"{CRLF}WARC-Refers-To: "), _uri(F.col("first_id")))).otherwise(""),
            F.lit(f"{CRLF}Content-Type: application/http; msgtype=response{CRLF}Content-Length: "),
            length.cast("string"), F.lit(CRLF + CRLF + _HTTP))
        self._write(index.join(first, "digest").select("page_id", "digest", header.alias("header")), "records")

    def payloads(self) -> DataFrame:
        """``digest, payload`` of every distinct payload; a damaged one is an error."""
        stored = self.table("payloads")
        whole = F.sha2("payload", 256) == F.col("digest")
        return stored.select("digest", F.when(whole, F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")).alias("payload"))

    def pages(self) -> DataFrame:
        """What the archive says of each page, measured on the stored payloads."""
        facts = self.payloads().select("digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                       base32_sha1(F.col("payload")).alias("payload_digest"))
        records = self.table("records")
        return records.join(facts, "digest").select(
            "page_id", "payload_bytes", "payload_digest",
            _field(F.col("header"), "WARC-Type: (\\w+)").alias("record_type"),
            _field(F.col("header"), "WARC-Refers-To: <urn:page:(.*)>")
            .cast(records.schema["page_id"].dataType).alias("refers_to"))

    def records(self) -> DataFrame:
        """``page_id, record`` with each record's exact text, without its two closing line ends."""
        body = F.when(_field(F.col("header"), "WARC-Type: (\\w+)") == "response",
                      F.col("payload").cast("string")).otherwise("")
        return self.table("records").join(self.payloads(), "digest").select(
            "page_id", F.concat("header", body).alias("record"))

    def export(self, path: str) -> None:
        """Write the records as plain WARC files, one per partition."""
        self.records().select("record").write.option("lineSep", CRLF + CRLF).text(path)
