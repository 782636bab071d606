"""List files and read byte ranges inside Spark tasks using Arrow file systems.

Spark's built-in sources either read whole files or alter their content: the text source strips
byte-order marks, decompresses by file extension and hides whether there is a trailing newline.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

BLOCK_SCHEMA = "file_id string, hidden boolean, start long, end long"
BLOCK_METADATA_SCHEMA = (
    f"{BLOCK_SCHEMA}, head binary, is_utf8 boolean, opens_quote boolean, keeps_quote_open boolean, "
    "resumes_at long"
)

# Marker files, checksums and temporary output from other jobs are not input data.
_METADATA_FILE_PATTERN = r"/_SUCCESS$|/\.[^/]*\.crc$|/_temporary/|/_[0-9a-f]{32}$"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_LOOKAHEAD_BYTES = 1 << 14


def list_blocks(folder: str, block_bytes: int, _: Iterable) -> Iterator[pa.RecordBatch]:
    """Yield ``BLOCK_SCHEMA`` rows for files under ``folder``; empty files get one empty block."""
    file_system, root = fs.FileSystem.from_uri(folder)
    entries = [file_system.get_file_info(root)]
    if not entries[0].is_file:
        entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
    for entry in entries:
        rel_path = entry.path.removeprefix(root)
        if entry.is_file and not re.search(_METADATA_FILE_PATTERN, rel_path):
            metadata = {
                "file_id": folder + rel_path,
                "hidden": bool(re.search("/[._]", rel_path)),
            }
            offsets = range(0, max(entry.size, 1), block_bytes)
            yield pa.RecordBatch.from_pylist(
                [
                    metadata | {"start": start, "end": start + block_bytes}
                    for start in offsets
                ]
            )


def describe_blocks(
    balanced: bytes, one_record: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Align each block to line boundaries and add its encoding and quote state metadata.

    ``opens_quote`` and ``keeps_quote_open`` indicate whether the block ends inside a quoted field,
    assuming it starts outside or inside one, respectively. In the latter case, ``resumes_at`` is
    the offset of the next record, or null if none starts in this block. The first block contains
    the entire header, which is included in ``head``.
    """

    def describe_block(block: dict, file: pa.NativeFile) -> dict:
        head = _read_head(file, one_record)
        start, end = (
            max(_find_line_start(file, offset), len(head)) if offset else 0
            for offset in (block["start"], block["end"])
        )
        content = file.read_at(end - start, start)
        with_open_quote = b'"' + content
        record_match = re.match(one_record + b"\n", with_open_quote)
        return block | {
            "start": start,
            "end": end,
            "head": head if block["start"] == 0 else b"",
            "is_utf8": len(content.decode(errors="ignore").encode()) == len(content),
            "opens_quote": not re.fullmatch(balanced, content),
            "keeps_quote_open": not re.fullmatch(balanced, with_open_quote),
            "resumes_at": record_match and start + record_match.end() - 1,
        }

    for batch in batches:
        blocks = pa.RecordBatch.from_pylist(
            [describe_block(*pair) for pair in _open_files(batch)]
        )
        resumes_at = blocks["resumes_at"].cast(pa.int64())
        yield blocks.drop_columns("resumes_at").append_column("resumes_at", resumes_at)


def with_content(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each row's ``start`` to ``end`` byte range into ``content``, one row per batch."""
    for batch in batches:
        for index, (row, file) in enumerate(_open_files(batch)):
            content = file.read_at(row["end"] - row["start"], row["start"])
            yield batch.slice(index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )


def _open_files(batch: pa.RecordBatch) -> Iterator[tuple[dict, pa.NativeFile]]:
    fs_cache = {}
    for row in batch.to_pylist():
        base_uri, path = re.fullmatch(
            r"(?s)(\w+://[^/]*|)(.*)", row["file_id"]
        ).groups()
        if base_uri not in fs_cache:
            fs_cache[base_uri] = fs.FileSystem.from_uri(f"{base_uri}/")
        file_system, root = fs_cache[base_uri]
        with file_system.open_input_file(root.rstrip("/") + path) as file:
            yield row, file


def _find_line_start(file: pa.NativeFile, min_offset: int) -> int:
    """Return the first offset >= ``min_offset`` that follows a line feed, or the file size."""
    for start in range(min_offset - 1, file.size(), _LOOKAHEAD_BYTES):
        if (newline_index := file.read_at(_LOOKAHEAD_BYTES, start).find(b"\n")) >= 0:
            return start + newline_index + 1
    return file.size()


def _read_head(file: pa.NativeFile, one_record: bytes) -> bytes:
    """Read enough full lines to cover the first record, whether or not the BOM is stripped."""
    header_re = re.compile(rb"(?:\r?\n)*+" + one_record + b"\n")
    read_size = _LOOKAHEAD_BYTES
    while True:
        prefix = file.read_at(read_size, 0)
        bom_length = len(prefix) - len(prefix.removeprefix(_BYTE_ORDER_MARK))
        with_bom = header_re.match(prefix)
        without_bom = header_re.match(prefix[bom_length:])
        if with_bom and without_bom:
            return prefix[: max(with_bom.end(), bom_length + without_bom.end())]
        if read_size >= file.size():
            return prefix
        read_size *= 4
