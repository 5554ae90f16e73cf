"""A compressed token ID file format with random access to individual documents.

Files follow the Zstandard seekable format, so ``zstd -d`` decompresses them to raw little-endian IDs. They contain:

- one independent Zstandard frame per document;
- a skippable frame with the byte width of a token ID and each document's ID;
- the seek table, a skippable frame with every frame's compressed size, uncompressed size and checksum.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and checksum flag of the Zstandard seekable format. The index can use any other skippable magic number.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_INDEX_MAGIC = 0x184D2A50
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_DOC_ID = "<?q"
_HEADER_BYTES = 8
_FOOTER_BYTES = 9
_ENTRY_BYTES = 12


class CorruptShardError(ValueError):
    """Raised when a file is truncated, is not a token shard, or fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class ShardWriter:
    """Appends documents to an open file, keeping only 21 bytes of index data per document in memory."""

    def __init__(self, file: BinaryIO, id_bytes: int, level: int = 1) -> None:
        self._file = file
        self._id_type = f"<u{id_bytes}"
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._index = bytearray([id_bytes])
        self._entries = array("I")

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as an independent frame."""
        uncompressed = token_ids.astype(self._id_type).tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self._index += struct.pack(_DOC_ID, doc_id is not None, doc_id or 0)

    def finish(self) -> None:
        """Write the index and the seek table."""
        index = bytes(self._index) + _checksum(self._index).to_bytes(4, "little")
        self._write_frame(
            struct.pack(_SKIPPABLE_HEADER, _INDEX_MAGIC, len(index)) + index, b""
        )
        seek_table = np.asarray(self._entries, "<u4").tobytes()
        seek_table += struct.pack(
            _FOOTER, len(seek_table) // _ENTRY_BYTES, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._file.write(
            struct.pack(_SKIPPABLE_HEADER, _SEEK_TABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._file.write(frame)
        self._entries.extend((len(frame), len(uncompressed), _checksum(uncompressed)))


class ShardReader:
    """Loads the seek table and index from the end of an open file, then reads documents by frame index.

    ``doc_ids`` lists the document IDs in frame order, and ``starts`` holds each document's token offset.
    """

    def __init__(self, file: BinaryIO, file_size: int) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(file_size - _FOOTER_BYTES, _FOOTER_BYTES)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not n_frames:
            raise CorruptShardError("The file does not end with a seek table.")
        seek_table = self._read(
            file_size - _FOOTER_BYTES - n_frames * _ENTRY_BYTES, n_frames * _ENTRY_BYTES
        )
        self._sizes, uncompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).astype(np.int64).T
        )
        self._offsets = np.cumsum(self._sizes) - self._sizes

        index = self._frame(n_frames - 1)[_HEADER_BYTES:]
        if _checksum(index[:-4]) != int.from_bytes(index[-4:], "little"):
            raise CorruptShardError("The document index fails its checksum.")
        self._id_type = f"<u{index[0]}"
        self.doc_ids = [
            doc_id if has_id else None
            for has_id, doc_id in struct.iter_unpack(_DOC_ID, index[1:-4])
        ]
        self.starts = (np.cumsum(uncompressed_sizes) - uncompressed_sizes)[
            :-1
        ] // index[0]

    def ids(self, frame_index: int) -> np.ndarray:
        """Decompress one document, verify its checksum and return its token IDs."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"Frame {frame_index} can't be decompressed."
            ) from error
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise CorruptShardError(f"Frame {frame_index} fails its checksum.")
        return np.frombuffer(uncompressed, self._id_type)

    def _frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._offsets[frame_index]), int(self._sizes[frame_index])
        )

    def _read(self, offset: int, n_bytes: int) -> bytes:
        if offset < 0:
            raise CorruptShardError("The file is cut short.")
        self._file.seek(offset)
        return self._file.read(n_bytes)
