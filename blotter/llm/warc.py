"""WARC archives: writing pages as records, and reading archives of any origin in parallel.

An archive has no index, and a payload may hold text that looks like the start
of a record. So every task lists the places in its part of a file that might
start a record, each with the place where the next record would follow.
Pointer jumping from the start of the file then keeps the places that the
chain of records really reaches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.storage import stored
from blotter.session import new_work_dir

MAGIC = "WARC/1.1\r\n"
#: What records of versions 1.0 and 1.1 begin with; the rest of the version follows.
_START = MAGIC[:7]
LINE, BLANK = "\r\n", "\r\n\r\n"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1: five hexadecimal digits at a time make four of base 32."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, *, revisit_from_bytes: int = 0) -> None:
    """Write a record per row of pages (page_id, url, html) to WARC files in path.

    The payload is the html in UTF-8, nothing for NULL. Of records with equal
    payloads of at least revisit_from_bytes bytes, that with the largest
    page_id is a response with the payload, and the others are revisits that
    refer to it; rows that share the largest page_id are all responses. A NULL
    page_id stays empty, and control characters in an address are dropped.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"size": F.octet_length("html"), "digest": payload_digest(F.col("html"))})
    holders = stored(
        pages.where(F.col("size") >= revisit_from_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1 AND holder IS NOT NULL").select("digest", "holder")
    )
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    lines = lambda *parts: F.concat_ws(LINE, *parts)
    response = lines(
        F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=UTF-8"),
        F.concat(F.lit("Content-Length: "), F.col("size")), F.lit(LINE),
    )
    body = F.concat(response, F.when(revisit, "").otherwise(F.col("html")))
    header = lines(
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x1F\x7F]", "")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("holder")))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("body")),
    )
    records = pages.join(holders, "digest", "left").withColumn("body", body)
    # The writer ends each row with a line feed, the last byte of a record.
    record = F.concat(F.lit(MAGIC), header, F.lit(BLANK), F.col("body"), F.lit(BLANK[:-1]))
    records.select(record.alias("value")).write.option("lineSep", "\n").text(path)


def _fields(header: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(b":") for line in header.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _parse(record: bytes, payloads: bool) -> tuple[int | None, dict]:
    """Length of the record that follows its first bytes, and what it says as far as it is there."""
    header, blank, rest = record.partition(b"\r\n\r\n")
    fields = _fields(header)
    size = fields.get("content-length", "")
    if header[:3] not in (b"0\r\n", b"1\r\n") or not blank or not (size.isascii() and size.isdigit()) or "warc-type" not in fields:
        return None, {}
    size = int(size)
    about = {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
    }
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        about["payload_digest"] = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        length = _fields(http).get("content-length", "")
        about["payload_bytes"] = int(length) if length.isdigit() else None
    else:
        about["payload_digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        about["payload_bytes"] = len(payload)
        about["payload"] = payload if payloads else None
    return len(header) + len(blank) + size + len(BLANK), about


_ABOUT = "record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
_KINDS = [pa.string()] * 5 + [pa.int64(), pa.binary()]
_NAMES = [field.split()[0] for field in _ABOUT.split(", ")]


def _fragments(spark: SparkSession, path: str) -> DataFrame:
    """What stands between two magics, with the file and the part of it that a task reads."""
    return spark.read.option("lineSep", _START).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("value"),
    )


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Each batch with the places of its fragments' magics, counted from the first fragment of their part."""
    now, at = None, 0
    for batch in batches:
        places = []
        for file, block, value in zip(*(batch.column(k).to_pylist() for k in range(2)), batch.column("value")):
            if (file, block) != now:
                now, at = (file, block), 0
            places.append(at)
            at += len(value.as_buffer() or b"") + len(_START)
        yield batch, places


def _candidates(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    for batch, places in _locate(batches):
        values = [v.as_py() or b"" for v in batch.column("value")]
        parsed = [_parse(v, payloads) for v in values]
        size = [len(v) + len(_START) for v in values]
        length = [None if n is None else n + len(_START) for n, _ in parsed]
        arrays = [batch.column("file"), batch.column("block"), *(pa.array(x, pa.int64()) for x in (places, size, length))]
        arrays += [pa.array([about.get(n) for _, about in parsed], k) for n, k in zip(_NAMES, _KINDS)]
        yield pa.RecordBatch.from_arrays(arrays, names=["file", "block", "place", "size", "length", *_NAMES])


def _pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, places in _locate(batches):
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], names=["file", "block", "value", "place"])


def _reached(runs: DataFrame) -> DataFrame:
    """Runs (file, at, next) that the chain of records from the start of their file reaches."""
    jumps = runs.select("file", "at", "next")
    reached = stored(jumps.where("at = 0").select("file", "at"))
    while True:
        # Each round doubles the number of runs that one jump crosses.
        ahead = jumps.join(reached, ["file", "at"]).select("file", F.col("next").alias("at"))
        wider = stored(reached.union(ahead.join(runs, ["file", "at"], "left_semi")).distinct())
        if wider.count() == reached.count():
            return reached
        reached = wider
        further = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("end"))
        jumps = stored(jumps.join(further, ["file", "next"]).select("file", "at", F.col("end").alias("next")))


def read_archives(spark: SparkSession, path: str, *, payloads: bool = False) -> DataFrame:
    """The records of uncompressed WARC 1.0 and 1.1 files, wherever the files are split.

    Returns file, offset, record_type, record_id, refers_to, target_uri,
    payload_digest (base32 SHA-1), payload_bytes and, if asked for, payload.
    Revisits report the payload that they refer to, without its bytes. What a
    damaged record hides is left out: the chain of records ends there. A file that
    does not begin with a record raises a ValueError.
    """
    found = stored(_fragments(spark, path).mapInArrow(
        lambda batches: _candidates(batches, payloads), f"file string, block long, place long, size long, length long, {_ABOUT}"
    ))
    parts = found.groupBy("file", "block").agg(F.max(F.col("place") + F.col("size")).alias("whole"))
    in_file = Window.partitionBy("file").orderBy("block")
    # What precedes a file's first magic counts as if a magic stood before it.
    parts = stored(parts.select(
        "file", "block", (F.sum("whole").over(in_file) - F.col("whole") - len(_START)).alias("begin")
    ))
    found = (
        found.join(parts, ["file", "block"])
        .withColumn("at", F.col("begin") + F.col("place"))
        .withColumn("next", F.col("at") + F.col("length"))
    )
    # Where records follow each other without a gap, a whole run of them is reached with its first.
    in_part = Window.partitionBy("file", "block").orderBy("at")
    found = found.withColumn("expected", F.lag("next").over(in_part)).withColumn("following", F.lead("at").over(in_part))
    landings = found.where("next IS NOT NULL AND NOT next <=> following").select("file", F.col("next").alias("at"))
    landings = stored(landings.distinct().withColumn("landing", F.lit(True)))
    found = found.join(landings, ["file", "at"], "left")
    head = F.when(~F.col("expected").eqNullSafe(F.col("at")) | F.col("landing") | (F.col("at") == 0), F.col("at"))
    found = stored(found.withColumn("head", F.last(head, ignorenulls=True).over(in_part)).where("next IS NOT NULL"))
    runs = stored(found.groupBy("file", F.col("head").alias("at")).agg(F.max("next").alias("next")))
    strange = parts.select("file").join(runs.where("at = 0"), "file", "left_anti").first()
    if strange:
        raise ValueError(f"{strange.file} does not begin with a WARC record")
    records = found.join(_reached(runs).withColumnRenamed("at", "head"), ["file", "head"])
    names = _NAMES if payloads else _NAMES[:-1]
    columns = ["file", F.col("at").alias("offset"), *names]
    divided = F.col("next") > F.col("at") + F.col("size")
    broken = stored(records.where(divided).select("file", "at", "next"))
    if broken.isEmpty():
        return records.select(*columns)
    return records.where(~divided).select(*columns).unionByName(
        _rejoined(spark, path, parts, broken, payloads).select("file", "offset", *names)
    )


def _rejoined(spark: SparkSession, path: str, parts: DataFrame, broken: DataFrame, payloads: bool) -> DataFrame:
    """Records (file, at, next) whose payload holds magics, parsed from all their fragments."""
    end = F.lead("begin").over(Window.partitionBy("file").orderBy("block"))
    spans = parts.withColumn("end", end).join(broken, "file").where("at < coalesce(end, next) AND next > begin")
    pieces = _fragments(spark, path).mapInArrow(_pieces_of, "file string, block long, value binary, place long")
    pieces = pieces.join(spans, ["file", "block"]).withColumn("from", F.col("begin") + F.col("place"))
    pieces = pieces.where("from >= at AND from < next")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            about = [_parse(_START.encode().join(values), payloads)[1] for values in batch.column("values").to_pylist()]
            arrays = [pa.array([x.get(n) for x in about], k) for n, k in zip(_NAMES, _KINDS)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *arrays], names=["file", "offset", *_NAMES])

    whole = pieces.groupBy("file", "at").agg(F.sort_array(F.collect_list(F.struct("from", "value"))).alias("values"))
    return whole.select("file", "at", "values.value").toDF("file", "at", "values").mapInArrow(
        parse, f"file string, offset long, {_ABOUT}"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each record says.

    The archives stay in the cluster's shared folder.
    """
    path = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
