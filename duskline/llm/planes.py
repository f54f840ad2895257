"""File format for token ids: fixed-size blocks are split into byte or bit planes, each compressed independently.

The high-order bytes or bits of ids vary far less than the low-order ones, so separating them improves compression.
File layout (little-endian):

    chunks      per block: the size of each plane (uint32), then the planes as zstandard frames with checksums
    index       per chunk: offset (uint64), number of ids and number of planes (uint32)
    documents   per document: document id (int64), its non-null flag (uint8), number of token ids (int64)
    trailer     number of chunks and of documents (uint64), ids per block and bits per plane (uint32), "IDPLANE1"
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16
COMPRESSION_LEVEL = 1

_TRAILER = "<QQII8s"
_CHUNK = np.dtype([("offset", "<u8"), ("n_ids", "<u4"), ("n_planes", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<i8")])


def to_planes(ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    """Split a block into byte planes (``plane_bits=8``) or packed bit planes (``plane_bits=1``).

    Planes are returned least significant first, up to the highest non-zero plane.
    """
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    planes = [(ids >> shift).astype(np.uint8) for shift in shifts]
    return planes if plane_bits == 8 else [np.packbits(plane & 1) for plane in planes]


def from_planes(planes: list[np.ndarray], plane_bits: int, n_ids: int) -> np.ndarray:
    """Reconstruct a block of token ids from the output of ``to_planes``."""
    ids = np.zeros(n_ids, "<u4")
    for index, plane in enumerate(planes):
        ids |= (plane if plane_bits == 8 else np.unpackbits(plane, count=n_ids)).astype(
            "<u4"
        ) << index * plane_bits
    return ids


class PlaneWriter:
    """Streaming writer that appends documents to a new file, buffering less than one block of ids between calls."""

    def __init__(
        self, file: pa.NativeFile, block_ids: int = BLOCK_IDS, plane_bits: int = 8
    ):
        self._file = file
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, write_checksum=True
        )
        self._waiting = np.empty(0, np.uint32)
        self._chunks = []
        self._documents = []
        self.n_documents = self.n_ids = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, counts: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            counts,
        ]
        self._documents.append(np.rec.fromarrays(columns, _DOCUMENT).tobytes())
        self.n_documents, self.n_ids = self.n_documents + len(counts), self.n_ids + len(
            token_ids
        )
        self._waiting = np.append(self._waiting, token_ids)
        while len(self._waiting) >= self._block_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any partial block, then write the chunk index, document table and trailer."""
        if len(self._waiting):
            self._write_chunk()
        trailer = struct.pack(
            _TRAILER,
            len(self._chunks),
            self.n_documents,
            self._block_ids,
            self._plane_bits,
            MAGIC,
        )
        self._file.write(
            b"".join(
                [np.array(self._chunks, _CHUNK).tobytes(), *self._documents, trailer]
            )
        )

    def _write_chunk(self) -> None:
        block, self._waiting = (
            self._waiting[: self._block_ids],
            self._waiting[self._block_ids :],
        )
        frames = [
            self._compressor.compress(plane)
            for plane in to_planes(block, self._plane_bits)
        ]
        self._chunks.append((self._file.tell(), len(block), len(frames)))
        self._file.write(
            b"".join(
                [np.array([len(frame) for frame in frames], "<u4").tobytes(), *frames]
            )
        )


class PlaneReader:
    """Random-access reader that loads only the chunks overlapping the requested range of token ids."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = file.size() - struct.calcsize(_TRAILER)
        trailer = file.read_at(struct.calcsize(_TRAILER), max(trailer_offset, 0))
        if not trailer.endswith(MAGIC):
            raise ValueError("This is not a complete file of token planes.")
        n_chunks, n_documents, self._block_ids, self._plane_bits, _ = struct.unpack(
            _TRAILER, trailer
        )
        index_offset = (
            trailer_offset
            - n_chunks * _CHUNK.itemsize
            - n_documents * _DOCUMENT.itemsize
        )
        metadata = file.read_at(trailer_offset - index_offset, index_offset)
        self._chunks = [
            *np.frombuffer(metadata, _CHUNK, n_chunks).tolist(),
            (index_offset, 0, 0),
        ]
        documents = np.frombuffer(
            metadata, _DOCUMENT, n_documents, n_chunks * _CHUNK.itemsize
        )
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.counts = documents["n_ids"].copy()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``."""
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(index)
            for index in range(first_block, -(-end // self._block_ids))
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            offset : offset + end - start
        ]

    def _block(self, index: int) -> np.ndarray:
        offset, n_ids, n_planes = self._chunks[index]
        chunk = np.frombuffer(
            self._file.read_at(self._chunks[index + 1][0] - offset, offset), np.uint8
        )
        sizes, payload = np.split(chunk, [4 * n_planes])
        frames = np.split(payload, np.cumsum(sizes.view("<u4"), dtype=np.int64))[:-1]
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        return from_planes(planes, self._plane_bits, n_ids)
