"""Decompress ZIP members inside Spark tasks, the only step with no built-in Spark reader."""

import csv
import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import BinaryIO

import pyarrow as pa

from tallyhouse.storage.task_files import open_file

SOUND = "sound"
BLOCK_BYTES = 1 << 20

# Exceptions the ZIP reader raises for truncated, corrupt, encrypted or unsupported content.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_CHUNK_SCHEMA = pa.schema(
    {
        "member": pa.string(),
        "block_no": pa.int64(),
        "header_line": pa.string(),
        "text": pa.string(),
        "status": pa.string(),
    }
)

# An archive's raw bytes or its file path.
ArchiveSource = bytes | str
RequiredColumns = Mapping[str, Sequence[str]]


class StorageReadError(Exception):
    """A file read failed. This does not imply corrupt content, so the task is retried."""


def get_archive_status(source: ArchiveSource, required_columns: RequiredColumns) -> str:
    """Validate an archive and return ``sound`` or the failure reason.

    An archive is valid if every required member is fully readable and has its required columns.
    """
    [status_chunk] = iter_archive_chunks(source, required_columns, wanted=())
    return status_chunk["status"]


def compute_archive_digest(source: ArchiveSource) -> str:
    """Return the SHA-256 hex digest of an archive's bytes."""
    digest = hashlib.sha256()
    with _open_source(source) as stream:
        while block := stream.read(BLOCK_BYTES):
            digest.update(block)
    return digest.hexdigest()


def column_names(header: str) -> list[str]:
    """Return the column names in a header line, or an empty list if it cannot be parsed."""
    try:
        return next(csv.reader([header], delimiter="\t"))
    except csv.Error:
        return []


def iter_archive_chunks(
    source: ArchiveSource, required_columns: RequiredColumns, wanted: Collection[str]
) -> Iterator[dict]:
    """Yield the text blocks of the ``wanted`` members, followed by the archive's ``status``.

    Each required member is decompressed once. A block is about ``BLOCK_BYTES`` of complete,
    LF-terminated lines. Corruption may be detected after some blocks have been yielded, so they
    are only valid if the final status is ``sound``.
    """
    with _open_source(source) as stream:
        try:
            archive = zipfile.ZipFile(stream)
        except _CORRUPTION_ERRORS:
            yield {"status": "unreadable"}
            return
        if not set(required_columns) <= set(archive.namelist()):
            yield {"status": "missing_member"}
            return
        status = SOUND
        try:
            for name, columns in required_columns.items():
                with archive.open(name) as member:
                    header = _read_header_line(member)
                    for block_no, block in enumerate(_iter_blocks(member)):
                        if name in wanted:
                            text = block.replace(b"\r\n", b"\n").decode(
                                "utf-8", "replace"
                            )
                            yield dict(
                                zip(_CHUNK_SCHEMA.names, (name, block_no, header, text))
                            )
                if not set(columns) <= set(column_names(header)):
                    status = "missing_column"
        except _CORRUPTION_ERRORS:
            status = "damaged_member"
        yield {"status": status}


def decompress_archives(
    record_batches: Iterator[pa.RecordBatch],
    required_columns: RequiredColumns,
    wanted: Collection[str],
) -> Iterator[pa.RecordBatch]:
    """Expand ``(archive_id, batch, source)`` rows into chunks using ``iter_archive_chunks``.

    Only one chunk is held in memory at a time.
    """
    for record_batch in record_batches:
        for row_index in range(record_batch.num_rows):
            key_columns = {
                key: record_batch[key].slice(row_index, 1)
                for key in ("archive_id", "batch")
            }
            for chunk in iter_archive_chunks(
                record_batch["source"][row_index].as_py(), required_columns, wanted
            ):
                chunk_columns = {
                    f.name: pa.array([chunk.get(f.name)], f.type) for f in _CHUNK_SCHEMA
                }
                yield pa.RecordBatch.from_pydict(key_columns | chunk_columns)


class _ArchiveFile(io.RawIOBase):
    """A file wrapper that keeps read errors distinct from the ``OSError`` of a corrupt member."""

    def __init__(self, location: str):
        self._stream = open_file(location)
        self.seek, self.tell, self.close = (
            self._stream.seek,
            self._stream.tell,
            self._stream.close,
        )

    def seekable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        try:
            return self._stream.read(size)
        except OSError as error:
            raise StorageReadError(error) from error


def _open_source(source: ArchiveSource) -> BinaryIO:
    return _ArchiveFile(source) if isinstance(source, str) else io.BytesIO(source)


def _read_header_line(member: BinaryIO) -> str:
    return (
        member.readline()
        .decode("utf-8-sig", "replace")
        .removesuffix("\n")
        .removesuffix("\r")
    )


def _iter_blocks(member: BinaryIO) -> Iterator[bytes]:
    while block := member.read(BLOCK_BYTES) + member.readline():
        yield block
