"""WARC archives of captured pages, and a globally ordered index of their captures.

Pages are written as gzip-compressed WARC files by Spark's text writer, each distinct
payload once and repeats as revisit records, and read back from the archives. Every
archive yields one locally sorted run of index entries. The runs are dealt out by
ranges of (URL key, timestamp, page) and each range merges its runs with a loser
tree, so that the ranges in order form complete capture histories.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.session import fresh_path

CRLF = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Records in one archive file; a reading task holds one file at a time.
ARCHIVE_RECORDS = 1000
CAPTURED_AT = "2026-01-01T00:00:00Z"
ENTRY = ("url_key string, captured_at string, page_id long, record_type string, payload_bytes long, "
         "payload_digest string, refers_to long, archive string, offset long")


def base32_digest(sha1_hex: Column) -> Column:
    """Base 32 of a SHA-1 given in hex: each 5 hex digits are 4 base-32 digits."""
    groups = [F.lpad(F.conv(F.substring(sha1_hex, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def url_key(url: Column) -> Column:
    """Sort key of a URL: lower-case host parts from the top domain down, then the path; scheme and fragment left out."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    rest = F.regexp_replace(bare, r"^[^/?]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.when(rest == "", "/").otherwise(rest))


def _lines(*pairs: tuple[str, Column]) -> Column:
    return F.concat(*(part for name, value in pairs for part in (F.lit(f"{name}: "), value, F.lit(CRLF))))


def warc_records(pages: DataFrame, revisit_bytes: int = 0) -> DataFrame:
    """One ``record`` (the text of a whole WARC record) per page of (page_id, url, html[, captured_at]).

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that with the
    largest page_id is a response and the others are revisits of it.
    """
    captured = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(CAPTURED_AT)
    rows = (pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"),
                         F.coalesce(captured, F.lit(CAPTURED_AT)).alias("captured_at"))
            .withColumns({"sha1": F.sha1(F.encode("html", "UTF-8")), "length": F.octet_length("html")}))
    keepers = rows.groupBy("sha1", "length").agg(F.max("page_id").alias("keeper"))
    placed = rows.join(keepers, ["sha1", "length"])
    revisits = F.coalesce((F.col("length") >= revisit_bytes) & (F.col("page_id") < F.col("keeper")), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("length").cast("string"), F.lit(CRLF * 2))
    block = F.when(revisits, http).otherwise(F.concat(http, F.col("html")))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _lines(("WARC-Type", F.when(revisits, "revisit").otherwise("response")), ("WARC-Target-URI", F.col("url")),
               ("WARC-Date", F.col("captured_at")), ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), page, F.lit(">"))),
               ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_digest(F.col("sha1")))),
               ("WARC-URL-Key", url_key(F.col("url"))), ("Content-Type", F.lit("application/http;msgtype=response"))),
        F.when(revisits, _lines(("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                                ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("keeper").cast("string"), F.lit(">")))))
        .otherwise(""),
        _lines(("Content-Length", F.octet_length(block).cast("string"))), F.lit(CRLF))
    return placed.select(F.concat(head, block).alias("record"))


def write_archives(records: DataFrame, path: str, archive_records: int = ARCHIVE_RECORDS) -> None:
    """Write records into new gzip-compressed WARC files of at most ``archive_records`` records under ``path``."""
    records.write.options(lineSep=CRLF * 2, compression="gzip", maxRecordsPerFile=archive_records).text(path)


def parse_archive(name: str, packed: bytes) -> list[tuple]:
    """Index entries of one archive in order of its records; digests and lengths of responses are taken from their payload."""
    data, at, entries = memoryview(gzip.decompress(packed)), 0, []
    whole = data.obj
    while at < len(data):
        body = whole.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in whole[at:body - 4].decode().split(CRLF)[1:])
        end = body + int(head["Content-Length"])
        payload = whole.index(b"\r\n\r\n", body) + 4
        if head["WARC-Type"] == "revisit":
            size = int(whole[body:payload].decode().rsplit("Content-Length: ", 1)[1])
            digest, refers_to = head["WARC-Payload-Digest"][5:], int(head["WARC-Refers-To"][10:-1])
        else:
            size, refers_to = end - payload, None
            digest = base64.b32encode(hashlib.sha1(data[payload:end]).digest()).decode()
        page = head["WARC-Record-ID"][10:-1]
        entries.append((head["WARC-URL-Key"], head["WARC-Date"], int(page) if page else None, head["WARC-Type"],
                        size, digest, refers_to, name, at))
        at = end + 4
    return entries


def order_of(entry: tuple) -> tuple:
    """Sort key of an index entry: URL key in UTF-8 order, timestamp, page; pages without an id first."""
    return entry[0].encode(), entry[1], entry[2] is not None, entry[2] or 0, entry[7], entry[8]


def _batches(entries: list[tuple]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in ENTRY.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in ENTRY.split(", ")]
    for start in range(0, len(entries), 10_000):
        columns = zip(*entries[start:start + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _sorted_runs(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in files:
        for name, content in zip(batch.column(0), batch.column(1)):
            archive = name.as_py().rsplit("/", 1)[-1]
            yield from _batches(sorted(parse_archive(archive, content.as_py()), key=order_of))


def merge_runs(runs: list[list], key) -> Iterator:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so an
    item costs one comparison per level on the path of the run it came from."""
    width = max(1, len(runs))
    sources = [iter(run) for run in runs]
    done = object()
    heads = [next(s, done) for s in sources] or [done]
    keys = [None if h is done else key(h) for h in heads]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or (keys[a] is not None and (keys[a], a) <= (keys[b], b))

    losers = [0] * width
    winners = [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    top = winners[1] if width > 1 else 0
    while keys[top] is not None:
        yield heads[top]
        heads[top] = next(sources[top], done)
        keys[top] = None if heads[top] is done else key(heads[top])
        node = (top + width) // 2
        while node:
            if not beats(top, losers[node]):
                top, losers[node] = losers[node], top
            node //= 2


def _merged_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for entry in zip(*(c.to_pylist() for c in batch.columns)):
            runs.setdefault(entry[7], []).append(entry)
    for run in runs.values():
        # Blocks of one run may arrive out of turn; the sort only rejoins them.
        run.sort(key=order_of)
    yield from _batches(list(merge_runs(list(runs.values()), order_of)))


def read_index(spark, path: str) -> DataFrame:
    """The capture index of all archives under ``path``, ordered by URL key, timestamp and page.

    Sorted runs, one per archive, are kept as a table beside other work files; the
    ranges that merge them hold index entries only, never payloads.
    """
    runs_path = fresh_path(spark, "capture-runs")
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    files.mapInArrow(_sorted_runs, ENTRY).write.parquet(runs_path)
    runs = spark.read.parquet(runs_path)
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merged_range, ENTRY)


def archive_pages(pages: DataFrame, revisit_bytes: int = 0, path: str | None = None) -> DataFrame:
    """Write ``pages`` as WARC archives and return their capture index, read back from the files.

    ``pages`` has page_id, url and html, and may have captured_at. Null html is an empty
    payload, a null url an empty one, a null captured_at the default date. A page
    without an id is a response, unless all of its copies lack one too: then each of
    them is. White space in URLs is written as %20. Further columns are not archived.
    """
    spark = pages.sparkSession
    path = path or fresh_path(spark, "archives")
    write_archives(warc_records(pages, revisit_bytes), path)
    return read_index(spark, path)
