"""Writes web pages as WARC 1.1 archives and reads such archives back, in chunks.

A payload travels as rows of record, chunk number and at most ``CHUNK_BYTES`` bytes, so no task
needs room for a whole record, however large. Its digest is carried along: each chunk updates it,
and the last one completes it. In the archive every chunk is a record of its own, as the format
provides for: the first opens the record, and ``continuation`` records follow it.

Spark's text writer and reader do the input and output, with CRLF for line ends, so archives can
lie wherever Spark can write, and a lost task is written again. They are compressed as a
whole, and each is read by one task, from front to back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.rows import join_groups
from eventide.session import checkpoint_root, scratch_path

CHUNK_BYTES = 256 << 10
SMALLEST_REVISIT = 100  # bytes; equal payloads below this are stored again
LINE_END = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
OUTPUT_BYTES = 16 << 20  # payload handed back to Spark at once

RECORDS = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, intact boolean"
CHUNKS = "record_id string, chunk int, data binary"


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payloads of ``pages`` (page_id, url, html) in chunks: page_id, url, content, row, chunk, chunks, data.

    ``content`` is a key of the row's values, ``row`` tells repeated rows apart. A null html is an empty payload of one chunk.
    """
    data = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    chunks = F.greatest(F.lit(1), F.ceil(F.octet_length("data") / chunk_bytes)).cast("int")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), data.alias("data"),
        F.xxhash64("page_id", "url", "html", F.col("url").isNull(), F.col("html").isNull()).alias("content"), F.monotonically_increasing_id().alias("row"),
    ).withColumn("chunks", chunks)
    return rows.select("page_id", "url", "content", "row", "chunks", "data", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")).withColumn(
        "data", F.substring("data", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))
    )


def payload_digests(chunks: DataFrame) -> DataFrame:
    """One row (page_id, content, payload_bytes, payload_digest) for each payload whose chunks follow each other in ``chunks``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, size = hashlib.sha256(), 0
        for batch in batches:
            ends, sizes, digests = [], [], []
            last = batch.column(2).to_pylist()
            for i, data in enumerate(batch.column(3)):
                piece = data.as_buffer()
                running.update(piece)
                size += len(piece)
                if last[i]:
                    ends.append(i)
                    sizes.append(size)
                    digests.append(running.hexdigest())
                    running, size = hashlib.sha256(), 0
            done = batch.take(pa.array(ends, pa.int64()))
            yield pa.record_batch([done.column(0), done.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], names=["page_id", "content", "payload_bytes", "payload_digest"])

    columns = ["page_id", "content", (F.col("chunk") + 1 == F.col("chunks")).alias("last"), "data"]
    return chunks.select(columns).mapInArrow(digest, "page_id long, content long, payload_bytes long, payload_digest string")


def _lines(*lines: Column | str) -> Column:
    """Header lines, each with its end; lines that are null are left out."""
    texts = [F.lit(line) if isinstance(line, str) else line for line in lines]
    return F.concat(*(F.coalesce(F.concat(t, F.lit(LINE_END)), F.lit("")) for t in texts))


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def _record_id(page_id: Column, content: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.concat(F.lit("unnamed:"), F.hex(content))))


def _as_records(chunks: DataFrame) -> Column:
    """The text of the archive record that holds a chunk, without its last line end."""
    own = _record_id(F.col("page_id"), F.col("content"))
    url = F.coalesce(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), own)
    first, several, revisit = F.col("chunk") == 0, F.col("chunks") > 1, F.col("revisit")
    response = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", _header("Content-Length", F.col("payload_bytes")), "")
    block, data = F.when(first, response).otherwise(F.lit("")), F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("data"))
    head = _lines(
        "WARC/1.1",
        _header("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        F.concat(F.lit("WARC-Record-ID: <"), own, F.when(first, "").otherwise(F.concat(F.lit(":"), F.col("chunk") + 1)), F.lit(">")),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", url),
        F.when(first, _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <"), _record_id(F.col("first_page"), F.col("content")), F.lit(">"))),
        F.when(several & ~revisit, _header("WARC-Segment-Number", F.col("chunk") + 1)),
        F.when(~first, F.concat(F.lit("WARC-Segment-Origin-ID: <"), own, F.lit(">"))),
        F.when(~first & (F.col("chunk") + 1 == F.col("chunks")), _header("WARC-Segment-Total-Length", F.length(response) + F.col("payload_bytes"))),
        F.when(first, F.lit("Content-Type: application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block) + F.octet_length(data)),
        "",
    )
    return F.concat(head.cast("binary"), block.cast("binary"), data, F.lit(LINE_END).cast("binary")).cast("string")


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Writes one record for each row of ``pages`` (page_id, url, html) to compressed archives in the new folder ``path``.

    Of records with equal payloads of at least 100 bytes, that with the smallest page_id is a
    ``response`` and the others are ``revisit`` records that refer to it; shorter payloads are
    always stored. A null html is an empty payload. Rows without page_id get an id made from their content, and come last.
    Repeated rows get a record each, all of the same kind. Other columns are left out.
    """
    checkpoint_root(pages.sparkSession)
    chunks = payload_chunks(pages, chunk_bytes)
    digests = payload_digests(chunks).checkpoint()
    groups = digests.groupBy("payload_digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("records"))
    revisit = (F.col("payload_bytes") >= SMALLEST_REVISIT) & F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_page")), F.lit(False)) & F.col("first_page").isNotNull()
    kinds = join_groups(digests.dropDuplicates(["page_id", "content"]), groups, "payload_digest", "records").select(
        "content", F.coalesce("page_id", F.lit(0)).alias("id"), "payload_bytes", "payload_digest", "first_page", revisit.alias("revisit")
    )
    records = chunks.withColumn("id", F.coalesce("page_id", F.lit(0))).join(kinds, ["id", "content"]).where("chunk = 0 or not revisit")
    records = records.sortWithinPartitions("id", "content", "row", "chunk")  # all chunks of a page are in one partition, however they were joined
    records.select(_as_records(records).alias("value")).write.option("compression", "gzip").option("lineSep", LINE_END).text(path)


class _Reader:
    """Follows an archive line by line and tells what belongs to which record."""

    def __init__(self) -> None:
        self.fields: dict[str, str] | None = None  # of the record at hand, while its header or block lasts
        self.record: dict = {}
        self.left, self.http = 0, False

    def read(self, lines: Iterable[bytes]) -> Iterator[tuple[dict, bytes | None]]:
        """Pieces of payload in order, each with its record; None after the last piece of a record."""
        for line in lines:
            if self.fields is None:  # between records
                if line.startswith(b"WARC/"):
                    self.fields, self.left = {}, -1
            elif self.left < 0:
                if line:
                    name, _, value = line.decode("utf-8", "replace").partition(":")
                    self.fields[name.strip().lower()] = value.strip()
                    continue
                self._open()
                if not self.left:
                    yield from self._close()
            else:
                piece = line + b"\r\n" if len(line) < self.left else line[: self.left]
                self.left -= len(piece)
                if self.http:  # the server's own header comes before the payload
                    self.http = bool(line)
                    name, _, value = line.partition(b":")
                    if name.lower() == b"content-length":
                        self.record["stated"] = int(value)
                elif piece:
                    yield self.record, piece
                if not self.left:
                    yield from self._close()

    def _open(self) -> None:
        fields = self.fields
        self.left = int(fields.get("content-length", 0))
        self.http = fields.get("content-type", "").startswith("application/http")
        if fields.get("warc-type") != "continuation":
            self.record = {"fields": fields, "stated": None}

    def _close(self) -> Iterator[tuple[dict, None]]:
        fields, self.fields = self.fields, None
        if "warc-segment-number" not in fields or "warc-segment-total-length" in fields:
            yield self.record, None


def _archive_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", LINE_END).text(path).select(F.col("value").cast("binary"))


def _named(fields: dict[str, str], name: str) -> str | None:
    return fields[name].strip("<>") if name in fields else None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives in ``path``, with size and digest of its whole payload.

    Both are taken from the payload itself and compared with what the record states (``intact``).
    A revisit has no payload; its row repeats what it states. Continuations count with the record that they continue.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, running, size = _Reader(), hashlib.sha256(), 0
        for batch in batches:
            rows = []
            for record, piece in reader.read(line.as_py() for line in batch.column(0)):
                if piece is not None:
                    running.update(piece)
                    size += len(piece)
                    continue
                fields = record["fields"]
                kind, stated = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha256:")
                found = (record["stated"], stated) if kind == "revisit" else (size, running.hexdigest())
                intact = found == (record["stated"] if record["stated"] is not None else found[0], stated or found[1])
                rows.append((_named(fields, "warc-record-id"), _named(fields, "warc-target-uri"), kind, _named(fields, "warc-refers-to"), *found, intact))
                running, size = hashlib.sha256(), 0
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    text = pa.string()
    schema = pa.schema([("record_id", text), ("url", text), ("record_type", text), ("refers_to", text), ("payload_bytes", pa.int64()), ("payload_digest", text), ("intact", pa.bool_())])
    return _archive_lines(spark, path).mapInArrow(read, RECORDS)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The payloads in the archives of ``path`` as rows (record_id, chunk, data), in pieces as they were stored or smaller."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, number = _Reader(), 0
        for batch in batches:
            rows, held = [], 0
            for record, piece in reader.read(line.as_py() for line in batch.column(0)):
                if piece is None:
                    number = 0
                    continue
                rows.append((_named(record["fields"], "warc-record-id"), number, piece))
                number, held = number + 1, held + len(piece)
                if held >= OUTPUT_BYTES:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        ids, numbers, data = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.record_batch([pa.array(ids, pa.string()), pa.array(numbers, pa.int32()), pa.array(data, pa.binary())], names=["record_id", "chunk", "data"])

    return _archive_lines(spark, path).mapInArrow(read, CHUNKS)


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archives ``pages`` in ``path``, reads the archives back and returns what they hold for each page."""
    write_archives(pages, path)

    def page(record_id: str) -> Column:
        return F.expr(f"try_cast(substring({record_id}, {len('urn:page:') + 1}) AS BIGINT)")

    return read_records(pages.sparkSession, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "intact"
    )


def run_web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages below the shared checkpoint folder and reads the archives back."""
    return archived_pages(spark.read.parquet(f"{folder}/pages.parquet"), scratch_path(spark, "warc"))
