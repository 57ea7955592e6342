"""Read and write WARC files (ISO 28500) as DataFrames with a string ``header`` and a binary ``block``.

I/O goes through Spark's built-in readers and writers, so any storage that Spark supports will work,
and a failed task leaves no partial file behind.
"""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit, nullif, regexp_extract

from coterie.sources.paths import locate

RECORD_SCHEMA = "header string, block binary"

HeaderFields = list[tuple[str, str]]

_HEADER_PATTERN = re.compile(rb"WARC/\d\.\d+\r?\n(?:[^\r\n]++\r?\n)*+(?=\r?\n)")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_WARC_MAGIC = b"WARC/"

_BATCH_BYTES = 4 << 20


def header_field(name: str) -> Column:
    """Extract the first value of the named field from the ``header`` column, or null if missing or empty."""
    return nullif(
        regexp_extract("header", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def parse_fields(header: str) -> tuple[str, HeaderFields]:
    """Parse a WARC or HTTP header into its first line and its unfolded ``(name, value)`` fields, in order."""
    first_line, *lines = re.sub(r"\r?\n[ \t]+", " ", header).split("\n")
    fields = (line.partition(":") for line in lines)
    return first_line.strip(), [
        (name.strip(), value.strip(" \t\r")) for name, colon, value in fields if colon
    ]


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return a digest in the ``algorithm:base32`` format used by WARC digest fields."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def make_record_id(name: str) -> str:
    """Derive a deterministic record ID from ``name``, so IDs are stable across reruns."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def make_record(
    fields: Iterable[tuple[str, str | None]], block: bytes
) -> tuple[str, bytes]:
    """Build a record from the non-empty ``fields``, adding the digest and content length of ``block``."""
    fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
        if value
    )
    return "\r\n".join(["WARC/1.1", *lines, ""]), block


def iter_record_batches(
    records: Iterable[tuple[str, bytes]],
) -> Iterator[pa.RecordBatch]:
    """Pack ``(header, block)`` pairs into Arrow record batches of a few megabytes."""
    headers, blocks, batch_bytes = [], [], 0
    for header, block in records:
        headers.append(header)
        blocks.append(block)
        batch_bytes += len(header) + len(block)
        if batch_bytes >= _BATCH_BYTES:
            yield pa.record_batch({"header": headers, "block": blocks})
            headers, blocks, batch_bytes = [], [], 0
    if headers:
        yield pa.record_batch({"header": headers, "block": blocks})


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.gz`` and ``.warc`` files at ``path``, which may be a file, directory or glob.

    Each file is streamed by one task, regardless of size. Bytes between records are skipped. A truncated
    record keeps its available bytes and gets a ``WARC-Truncated`` field. Corrupt compressed data raises an error
    unless Spark is configured to ignore corrupt files. Incomplete :func:`write_warc` output also raises an error.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
            yield from iter_record_batches(_split_records(map(itemgetter(1), chunks)))

    def read_lines(pattern: str) -> DataFrame:
        return spark.read.text(path, lineSep="\n", pathGlobFilter=pattern).filter(
            "_metadata.file_size > 0"
        )

    if incomplete_files := read_lines("part-*.txt").inputFiles():
        raise ValueError(
            f"{incomplete_files[0]} belongs to an archive that was not finished"
        )
    columns = (
        "xxhash64(_metadata.file_path) AS file",
        "concat(binary(value), X'0A') AS data",
    )
    lines = read_lines("*.gz").selectExpr(*columns, "bigint(NULL) AS size")
    # Spark splits uncompressed files across tasks, so their original line order must be restored.
    sort_key = (
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place"
    )
    uncompressed = read_lines("*.warc").selectExpr(
        *columns, "_metadata.file_size AS size", sort_key
    )
    if uncompressed.inputFiles():
        lines = lines.union(
            uncompressed.repartition("file")
            .sortWithinPartitions("file", "place")
            .drop("place")
        )
    return lines.mapInArrow(parse_partition, RECORD_SCHEMA)


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Concatenate lines into per-file chunks. If ``size`` is known, drop a final newline that the file lacked."""
    remaining_by_file = {}
    for batch in batches:
        for file_id in batch["file"].unique().to_pylist():
            lines = batch.filter(pc.equal(batch["file"], file_id))
            chunk = b"".join(lines["data"].to_numpy(zero_copy_only=False))
            remaining_bytes = remaining_by_file.get(file_id, lines["size"][0].as_py())
            remaining_by_file = {
                file_id: remaining_bytes and remaining_bytes - len(chunk)
            }
            yield file_id, chunk[:remaining_bytes]


def _split_records(chunks: Iterator[bytes]) -> Iterator[tuple[str, bytes]]:
    """Split a byte stream into records. Records are length-delimited, so a block may contain arbitrary bytes."""
    buffer = bytearray()
    while True:
        header_match = _HEADER_PATTERN.search(buffer)
        if not header_match:
            if (chunk := next(chunks, None)) is None:
                return
            # Headers contain no blank lines, so a partial header must start after the last blank line.
            header_start = buffer.find(
                _WARC_MAGIC, max(buffer.rfind(b"\n\n"), buffer.rfind(b"\n\r\n"), 0)
            )
            del buffer[: header_start if header_start >= 0 else -len(_WARC_MAGIC)]
            buffer += chunk
            continue
        header = bytes(header_match[0])
        start = buffer.index(b"\n", header_match.end()) + 1
        stop = start + (
            int(length_match[1])
            if (length_match := _CONTENT_LENGTH_PATTERN.search(header))
            else 0
        )
        while len(buffer) < stop and (chunk := next(chunks, None)) is not None:
            buffer += chunk
        if len(buffer) < stop:
            header += b"WARC-Truncated: unspecified\r\n"
        yield header.decode(errors="replace"), bytes(buffer[start:stop])
        del buffer[:stop]


def write_warc(
    records: DataFrame, output_dir: str, suffix: str = ".warc.gz", level: int = 3
) -> None:
    """Write one file per partition to a new ``output_dir``, with each record as a separate gzip member.

    Rows with a null header are skipped, and a null block is written as empty. Files are then renamed to end in
    ``suffix``, and the success marker is written last. :func:`read_warc` rejects output with unrenamed files.
    """

    def compress_records(batch: pa.Array) -> pa.Array:
        # Spark appends a separator to each row, here a zero byte, which replaces the member's last byte. That
        # is the high byte of the uncompressed size, so a member of 16 MB or more needs an empty member after it.
        members = (gzip.compress(record.as_py(), level, mtime=0) for record in batch)
        zero_terminated = (
            member + gzip.compress(b"", mtime=0) if member[-1] else member
            for member in members
        )
        return pa.array([member[:-1] for member in zero_terminated], pa.binary())

    serialized = expr(
        "concat(binary(header), X'0D0A', coalesce(block, X''), X'0D0A0D0A')"
    )
    member = arrow_udf(compress_records, "binary")(serialized)
    members = records.filter("header IS NOT NULL").select(member.cast("string"))
    writer = members.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    fs, output_path = locate(records.sparkSession, output_dir)
    for status in fs.listStatus(output_path):
        if (source_path := status.getPath().toString()).endswith(".txt"):
            _, target_path = locate(
                records.sparkSession, source_path.removesuffix(".txt") + suffix
            )
            if not fs.rename(status.getPath(), target_path):
                raise OSError(f"could not give {source_path} its suffix")
    fs.create(output_path.suffix("/_SUCCESS")).close()
