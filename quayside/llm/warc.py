"""Write WARC files (ISO 28500) and read them by byte range, so that a large file can be split across tasks."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.operators.lookup import broadcast_if_small
from quayside.sources import files
from quayside.workspace import Scratch, materialize

ARCHIVE_BYTES = 8 << 20
RANGE_BYTES = 16 << 20

_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_RECORD_START_BYTES = 10
_MAX_HEADER_BYTES = 1 << 20
_FETCH_BYTES = 1 << 20
_GZIP_FORMAT = zlib.MAX_WBITS | 16
_DECOMPRESS_CHUNK_BYTES = 8192
# Approximate WARC header overhead per page.
_HEADER_BYTES = 300
# Non-alphanumeric characters allowed in a URI.
_URI_SAFE_CHARACTERS = "!#$%&'()*+,-./:;=?@[]_~"

_SEGMENT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "range_start": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def build_page_record(
    page_id: int | None, url: str | None, html: str | None, captured_at: datetime
) -> bytes:
    """Serialise a page as a ``resource`` record. Null HTML becomes empty, and a missing URL becomes ``about:blank``."""
    block = (html or "").encode()
    digest = base64.b32encode(hashlib.sha256(block).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_SAFE_CHARACTERS),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def save_archive(dir_uri: str, name: str, chunks: Iterable[bytes]) -> int:
    """Write a file from a task to a temporary path, rename it once complete, and return its size."""
    fs, path = FileSystem.from_uri(dir_uri)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        size = sum(map(stream.write, chunks))
    fs.move(temp_path, f"{path}/{name}")
    return size


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write ``pages`` to WARC files in a new directory, one gzip member per row, and return file names and sizes.

    Pages are hash-partitioned, so a large host does not skew any one file. Each file holds about
    ``archive_bytes`` of records before compression. File contents depend only on the rows, so task
    retries are idempotent.
    """
    if files.exists(pages.sparkSession, output_dir):
        raise FileExistsError(output_dir)
    pages, uri = pages.select("page_id", "url", "html"), files.to_arrow_uri(
        pages.sparkSession, output_dir
    )
    total_bytes = (
        pages.agg(
            F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + _HEADER_BYTES)
        ).first()[0]
        or 0
    )
    n_archives = total_bytes // archive_bytes + 1
    bucketed_pages = pages.select(
        F.pmod(F.hash("*"), F.lit(n_archives)).alias("number"), "*"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for archive_index, archive_rows in groupby(rows, key=itemgetter(0)):
            name = f"pages-{archive_index:06d}.warc.gz"
            records = (
                gzip.compress(build_page_record(*page, captured_at), 4, mtime=0)
                for _, *page in archive_rows
            )
            yield pa.record_batch(
                {"archive": [name], "n_bytes": [save_archive(uri, name, records)]}
            )

    sorted_pages = bucketed_pages.repartitionById(
        n_archives, "number"
    ).sortWithinPartitions(bucketed_pages.columns)
    listing = materialize(
        sorted_pages.mapInArrow(write_partition, "archive string, n_bytes bigint"),
        "archives",
    )
    files.write_text(pages.sparkSession, f"{output_dir}/_SUCCESS", "")
    return listing


class Segment(NamedTuple):
    """A byte range of a file: either a record with its header fields, or bytes with no readable record."""

    start: int
    end: int
    fields: dict[str, str]


class _BufferedFileView:
    """A view of an open file that supports bytes-style slicing. Only the most recently fetched range is buffered."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._start = 0
        self._held = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start >= stop:
            return b""
        if start < self._start or stop > self._start + len(self._held):
            self._start, self._held = start, self._file.read_at(
                max(stop - start, _FETCH_BYTES), start
            )
        return self._held[start - self._start : stop - self._start]


def _parse_header(head: bytes, start: int) -> Segment | None:
    """Parse the header in ``head``, the leading bytes of the record at ``start``. Return None if it is invalid."""
    header_end = head.find(_BLANK_LINE)
    if header_end < 0 or not head.startswith(b"WARC/"):
        return None
    lines = (
        line.partition(":")
        for line in head[:header_end].decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    return Segment(
        start,
        start + header_end + int(fields["content-length"]) + 2 * len(_BLANK_LINE),
        fields,
    )


def _parse_plain_record(data: bytes | _BufferedFileView, start: int) -> Segment | None:
    head = data[start : start + _DECOMPRESS_CHUNK_BYTES]
    record = _parse_header(
        head if _BLANK_LINE in head else data[start : start + _MAX_HEADER_BYTES], start
    )
    return (
        record
        if record and data[record.end - len(_BLANK_LINE) : record.end] == _BLANK_LINE
        else None
    )


def _parse_gzip_record(data: bytes | _BufferedFileView, start: int) -> Segment | None:
    """Parse the record in the gzip member at ``start``. Only the header is kept, regardless of decompressed size."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    head = b""
    decompressed_size = 0
    read_offset = start
    while not decompressor.eof and read_offset < len(data):
        compressed = data[read_offset : read_offset + _DECOMPRESS_CHUNK_BYTES]
        try:
            decompressed = decompressor.decompress(compressed)
        except zlib.error:
            return None
        head += decompressed[: _MAX_HEADER_BYTES - len(head)]
        decompressed_size = decompressed_size + len(decompressed)
        read_offset = read_offset + len(compressed)
    record = _parse_header(head, 0)
    if not (decompressor.eof and record and record.end == decompressed_size):
        return None
    return Segment(start, read_offset - len(decompressor.unused_data), record.fields)


def split_archive(
    data: bytes | _BufferedFileView, start: int = 0, stop: int | None = None
) -> Iterator[Segment]:
    """Split a file, or a byte range of it, into segments that cover every byte exactly once.

    A record that starts in the range is read to its end. After corrupt data, parsing resumes at the next record.
    """
    stop = len(data) if stop is None else stop
    buffer = data[start : stop + _RECORD_START_BYTES]
    covered_end = search_from = start
    while (
        marker := _RECORD_START.search(buffer, search_from - start)
    ) and start + marker.start() < stop:
        parse_record = (
            _parse_plain_record if marker[0].startswith(b"WARC") else _parse_gzip_record
        )
        record = parse_record(data, start + marker.start())
        if record is None:
            search_from = start + marker.end()
            continue
        if covered_end < record.start:
            yield Segment(covered_end, record.start, {})
        yield record
        covered_end = search_from = record.end
    if covered_end < stop:
        yield Segment(covered_end, stop, {})


def _sha256(data: _BufferedFileView, start: int, end: int) -> str:
    digest = hashlib.sha256()
    for offset in range(start, end, _FETCH_BYTES):
        digest.update(data[offset : min(offset + _FETCH_BYTES, end)])
    return digest.hexdigest()


def _hash_ranges(ranges: DataFrame, dir_uri: str) -> DataFrame:
    """Parse and hash the segments that start in each ``(file name, start, stop)`` byte range."""

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(dir_uri)
        for name, range_start, range_stop in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            with fs.open_input_file(f"{path}/{name}") as file:
                data = _BufferedFileView(file)
                rows = [
                    {
                        "archive": name,
                        "range_start": range_start,
                        "offset": start,
                        "length": end - start,
                        "sha256": _sha256(data, start, end),
                        "readable": bool(fields),
                        "record_id": fields.get("warc-record-id"),
                        "target_uri": fields.get("warc-target-uri"),
                    }
                    for start, end, fields in split_archive(
                        data, range_start, range_stop
                    )
                ]
            yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)

    return ranges.mapInArrow(hash_segments, from_arrow_schema(_SEGMENT_SCHEMA))


def _plan_byte_ranges(
    spark: SparkSession, input_dir: str, range_bytes: int
) -> DataFrame:
    """Split the WARC files directly under ``input_dir`` into byte ranges, with about one range per partition."""
    listing = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).where("length > 0")
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = listing.select(
        F.substring_index("path", "/", -1).alias("archive"),
        starts.alias("start"),
        "length",
    )
    ranges = ranges.select(
        "archive",
        "start",
        F.least(F.col("start") + range_bytes, "length").alias("stop"),
    )
    return ranges.repartition(max(ranges.count(), 1), "archive", "start")


def read_segments(
    spark: SparkSession,
    input_dir: str,
    scratch: Scratch,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return the location and SHA-256 of every record in a directory's plain or per-record gzipped WARC files.

    Bytes between readable records get their own rows, which never extend past the end of their range, so
    any change to a file changes at least one row. A task buffers ``range_bytes`` regardless of file or record size.

    A task cannot tell whether its range starts mid-record. It parses the range as if it did not, and any
    overlap with records from earlier ranges is removed afterwards.
    """
    uri = files.to_arrow_uri(spark, input_dir)
    segments = scratch.store(
        _hash_ranges(_plan_byte_ranges(spark, input_dir, range_bytes), uri), "segments"
    )
    offset = F.col("offset")
    end = F.col("offset") + F.col("length")
    covered_end = F.col("covered")

    preceding_window = (
        Window.partitionBy("archive")
        .orderBy("range_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage = segments.groupBy("archive", "range_start").agg(F.max(end).alias("reach"))
    coverage = coverage.select(
        "archive",
        "range_start",
        F.zeroifnull(F.max("reach").over(preceding_window)).alias("covered"),
    )
    with_coverage = segments.join(
        broadcast_if_small(scratch.store(coverage, "reaches")),
        ["archive", "range_start"],
    )

    remainders = with_coverage.where(
        (offset < covered_end) & (covered_end < end)
    ).select("archive", covered_end, end.alias("stop"))
    return (
        with_coverage.where(offset >= covered_end)
        .drop("covered")
        .union(_hash_ranges(remainders, uri))
        .drop("range_start")
    )
