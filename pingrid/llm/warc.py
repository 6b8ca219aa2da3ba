"""Reading and parsing of WARC records (ISO 28500) and the HTTP messages they contain."""

import gzip
import io
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pingrid.frames import with_evaluated
from pingrid.llm.batches import BATCH_BYTES

# Maps output column names to WARC header fields.
_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
}
_BLANK_LINE = r"'\r\n\r\n'"
_GZIP_MAGIC = b"\x1f\x8b"


class _GzipReader(io.RawIOBase):
    """A gzip reader that treats truncation as a normal end of file, as for an uncompressed file."""

    def __init__(self, compressed: io.BufferedReader) -> None:
        self._file = gzip.GzipFile(fileobj=compressed)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto1(buffer)
        except EOFError:
            return 0


def _block(stream: io.BufferedIOBase, max_bytes: int) -> Iterator[bytes]:
    """Yield up to ``max_bytes`` bytes in chunks, so a bad Content-Length cannot over-allocate."""
    while chunk := stream.read(min(max_bytes, BATCH_BYTES)):
        max_bytes -= len(chunk)
        yield chunk


def _iter_records(file: pa.NativeFile) -> Iterator[bytes]:
    stream = io.BufferedReader(file, BATCH_BYTES)
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(_GzipReader(stream))
    for line in stream:
        if line.startswith(b"WARC/"):
            header_lines, content_length = [line], 0
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
                name, _, value = header_lines[-1].partition(b":")
                if name.lower() == b"content-length" and value.strip().isdigit():
                    content_length = int(value)
            yield b"".join([*header_lines, *_block(stream, content_length)])


def _read_record_batches(
    opened: Callable[[Any], pa.NativeFile], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for source in chain.from_iterable(batch[0] for batch in batches):
        with opened(source.as_py()) as file:
            for record in _iter_records(file):
                records.append(record)
                if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                    yield pa.record_batch({"record": records})
                    records, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _open_input_stream(address: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(
        quote(address, safe="%/:=").replace("s3a://", "s3://", 1)
    )
    return filesystem.open_input_stream(path, compression=None)


def read_records(spark: SparkSession, path: str, *, stream: bool = True) -> DataFrame:
    """Read plain or gzipped WARC files of any size into a binary ``record`` column.

    Spark lists the files and distributes them to tasks, which stream them through Arrow
    filesystems. Set ``stream=False`` for storage that only Spark can open; each file is then loaded
    fully into memory, up to 2 GB. A truncated file yields all the data it contains, and
    ``parse_records`` flags its last record as truncated.
    """
    source_col, open_file = (
        ("_metadata.file_path", _open_input_stream)
        if stream
        else ("content", pa.BufferReader)
    )
    files = spark.read.format("binaryFile").load(path).select(source_col)
    return files.mapInArrow(partial(_read_record_batches, open_file), "record binary")


def _header_field_sql(name: str) -> str:
    return rf"nullif(trim(regexp_extract(head, '(?i)\r\n{name}:[ \t]*([^\r]*)')), '')"


def parse_records(raw_df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse each record into a row of its WARC fields and, if present, its HTTP response fields.

    The columns are ``record_id``, ``record_type``, ``target_uri``, ``profile``, ``payload_digest``,
    ``captured_at``, ``truncated``, ``status``, ``headers`` as a list of ``(name, value)``, and
    ``payload``. Missing or malformed fields are null. A record is truncated if it has a
    ``WARC-Truncated`` header, is one of several segments, or is shorter than its Content-Length.
    """
    df = raw_df.select(col(record_col).cast("binary").alias("record"))
    df = with_evaluated(
        df, "head", f"substring_index(string(record), {_BLANK_LINE}, 1)"
    )
    df = with_evaluated(
        df, "claimed", f"try_cast({_header_field_sql('Content-Length')} AS bigint)"
    )
    block_length_sql = (
        "int(IF(claimed >= 0, least(claimed, octet_length(record)), NULL))"
    )
    df = with_evaluated(
        df, "block", f"substring(record, octet_length(head) + 5, {block_length_sql})"
    )
    df = with_evaluated(
        df.drop("record"),
        "http",
        f"""IF(startswith(string(block), 'HTTP/'),
               substring_index(string(block), {_BLANK_LINE}, 1), NULL)""",
    )
    lines_sql = r"split(regexp_replace(decode(binary(http), 'ISO-8859-1'), '\r\n[ \t]+', ' '), '\r\n')"
    headers_sql = rf"""transform(
        filter({lines_sql}, (line, number) -> number > 0 AND instr(line, ':') > 1),
        line -> named_struct(
            'name', trim(substring_index(line, ':', 1)),
            'value', btrim(substring(line, instr(line, ':') + 1), ' \t')))"""
    is_partial_sql = r"head RLIKE '(?i)\r\nWARC-(Truncated|Segment-Number):'"
    return df.selectExpr(
        *(f"{_header_field_sql(name)} AS {column}" for column, name in _FIELDS.items()),
        f"try_cast({_header_field_sql('WARC-Date')} AS timestamp) AS captured_at",
        f"{is_partial_sql} OR octet_length(block) < claimed AS truncated",
        "try_cast(regexp_extract(http, '^[^ ]+ +([0-9]{3})') AS int) AS status",
        f"{headers_sql} AS headers",
        "substring(block, octet_length(http) + 5) AS payload",
    )
