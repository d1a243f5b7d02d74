"""Web archives (WARC) without repeated payloads.

Records whose payload another record already holds are written as revisits: a
header that refers to the original response.  Only digests and ids decide which
record is the original; payloads move once, to be written.

Archives are written and read through Spark's own text files, so any storage
that Spark reaches will do and no record has to fit more than its own task.
Every record begins with the id of its archive run, a fresh UUID that no payload
can contain, and readers find the records by it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.session import materialize, scratch_path

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _start(run: str) -> str:
    return f"WARC/1.1{END}WARC-Warcinfo-ID: <urn:uuid:{run}>{END}"


def find_revisits(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``original``: the record that holds this record's payload, null if it is itself.

    ``records`` has ``id, payload, payload_digest``.  Of records with equal
    payloads of at least ``min_bytes`` the one with the largest id is the
    original.  The aggregate combines within each task before the shuffle, and
    adaptive execution splits the join of a payload that very many records share.
    """
    heads = records.filter(F.octet_length("payload") >= min_bytes).select("id", "payload_digest")
    originals = heads.groupBy("payload_digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).filter(
        "n > 1").drop("n")
    return records.join(originals, "payload_digest", "left").withColumn(
        "original", F.when(F.col("id").eqNullSafe(F.col("original")) | (F.octet_length("payload") < min_bytes), None)
        .otherwise(F.col("original")))


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ``id, url, payload, payload_digest, original`` as WARC 1.1 files under a new path."""
    run, now = str(uuid.uuid4()), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    name = lambda record: F.concat(F.lit(f"<urn:uuid:{run}:"), F.coalesce(record.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length("payload"), F.lit(END + END))
    revisit = F.col("original").isNotNull()
    block = F.when(revisit, F.lit("")).otherwise(F.concat(http, F.col("payload")))
    field = lambda label, value: F.concat(F.lit(f"{label}: "), value, F.lit(END))
    record = F.concat(
        F.lit(_start(run)), field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", name(F.col("id"))), field("WARC-Date", F.lit(now)),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(field("WARC-Refers-To", name(F.col("original"))),
                                 field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(F.lit("")),
        F.coalesce(field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block)), F.lit(END), block, F.lit(END + "\r"))
    # The text writer ends each record with the last line feed.
    record_rows = records.select(record.alias("value"))
    about = f"software: cropcast{END}format: WARC File Format 1.1{END}"
    info = (f"WARC/1.1{END}WARC-Type: warcinfo{END}WARC-Record-ID: <urn:uuid:{run}>{END}WARC-Date: {now}{END}"
            f"Content-Type: application/warc-fields{END}Content-Length: {len(about)}{END}{END}{about}{END}\r")
    spark = records.sparkSession
    spark.range(1).select(F.lit(info).alias("value")).coalesce(1).write.text(f"{path}/info")
    record_rows.write.text(f"{path}/records", compression=compression)


def _header(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?m)^{name}: (.*?)\r?$", 1), F.lit(""))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back: one row per record.

    Returns ``id`` (string), ``url, record_type, refers_to, payload`` and the
    header's ``payload_digest``.  A revisit's payload is null.
    """
    info = spark.read.text(f"{path}/info", wholetext=True).first()[0]
    run = info.split("WARC-Record-ID: <urn:uuid:")[1].split(">")[0]
    gap = END + END
    parts = spark.read.text(f"{path}/records", lineSep=_start(run)).filter(F.startswith("value", F.lit("WARC-Type: ")))
    cut = parts.withColumn("head", F.substring_index("value", gap, 1)).withColumn(
        "block", F.substr("value", F.length("head") + len(gap) + 1))
    payload = F.expr("substr(block, instr(block, '\\r\\n\\r\\n') + 4)")
    record_id = lambda name: F.nullif(F.regexp_extract(_header(name), r":([^:>]*)>$", 1), F.lit(""))
    return cut.select(
        record_id("WARC-Record-ID").alias("id"), _header("WARC-Target-URI").alias("url"),
        _header("WARC-Type").alias("record_type"), record_id("WARC-Refers-To").alias("refers_to"),
        F.substring_index(_header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        F.when(_header("WARC-Type") == "response", F.substr(payload, F.lit(1), F.length(payload) - len(gap)))
        .alias("payload"))


def archive_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", *,
                  min_bytes: int = 1000, path: str | None = None) -> DataFrame:
    """Write one WARC record per page, repeated payloads as revisits, and read the archives back.

    Returns per input row ``key, url, record_type, refers_to, payload_bytes,
    payload_digest``, the last two of the full payload, which revisits take
    from the response they refer to.  A null html is an empty payload.  Rows
    that repeat an id and a payload are each written, as responses if that id
    is the largest with the payload.  Other columns are ignored; an empty table
    gives no rows.  ``path`` must be new and shared by all executors; by
    default the archives go to the session's shared folder.
    """
    path = path or scratch_path(pages.sparkSession, "archives")
    payload = F.coalesce(F.col(html), F.lit(""))
    records = pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload"),
                           F.sha1(payload).alias("payload_digest"))
    write_archives(find_revisits(records, min_bytes), path)
    heads = materialize(read_archives(pages.sparkSession, path).select(
        "id", "url", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("own_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest")), "archive-heads")
    originals = heads.filter("record_type = 'response'").groupBy("payload_digest").agg(
        F.max("own_bytes").alias("full_bytes"))
    revisits = heads.filter("record_type = 'revisit'").join(originals, "payload_digest", "left")
    whole = heads.filter("record_type = 'response'").withColumn("full_bytes", F.col("own_bytes")).unionByName(revisits)
    kind = pages.schema[key].dataType
    return whole.select(F.col("id").cast(kind).alias(key), "url", "record_type", F.col("refers_to").cast(kind).alias(
        "refers_to"), F.col("full_bytes").alias("payload_bytes"), "payload_digest")
