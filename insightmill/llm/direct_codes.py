"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): compressed integers with random access.

Level 0 stores the lowest bits of every value, plus a continuation bitmap that flags the values with more bits. Level 1
stores the next bits of only those values, and so on. A value's index on the next level is the number of set bits before
its own, which a rank directory provides in constant time.

The binary layout consists of little-endian 64-bit words:

    level count, then chunk width and value count of each level
    per level: the bit-packed chunks and one padding word; then, on all levels but the last,
               the continuation bitmap in whole blocks of 512 bits, and the number of set bits before each block
"""

from dataclasses import dataclass

import numpy as np

from insightmill.llm.spans import unaligned_uint64_view

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_FLAG_COST_BITS = 1 + 64 / _BLOCK_BITS


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that encode ``values`` in the fewest bits, by dynamic programming over split points."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {}
    for low_bit in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << low_bit) if low_bit else len(values)
        split_options = (
            (
                count * (split - low_bit + _FLAG_COST_BITS) + best[split][0],
                [split - low_bit, *best[split][1]],
            )
            for split in range(low_bit + 1, max_bits)
        )
        best[low_bit] = min(
            [(count * (max_bits - low_bit), [max_bits - low_bit]), *split_options],
            key=lambda option: option[0],
        )
    return best[0][1]


def _chunk_words(count: int, width: int) -> int:
    return -(-count * width // 64) + 1


def _block_count(count: int) -> int:
    return count // _BLOCK_BITS + 1


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks in groups of 64. Each group fills ``width`` words, so a lane has the same offset in all groups."""
    lanes = np.pad(chunks, (0, 128 - len(chunks) % 64)).reshape(-1, 64).T.copy()
    words = np.zeros((width + 1, lanes.shape[1]), np.uint64)
    for lane_index, lane in enumerate(lanes):
        (word_index, shift), lane = divmod(lane_index * width, 64), lane.astype(
            np.uint64
        )
        words[word_index] |= lane << shift
        if shift + width > 64:
            words[word_index + 1] |= lane >> 64 - shift
    return words[:width].T.ravel()[: _chunk_words(len(chunks), width)]


def encode(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Encode uint32 values. ``widths`` must cover the largest value's bit length and defaults to the optimal widths."""
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"chunks of {widths} bits cannot hold {values.max()}")
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_bits(values & (1 << width) - 1, width))
        if level < len(widths):
            has_more_bits = values >= 1 << width
            bitmap = np.packbits(has_more_bits, bitorder="little")
            bitmap = np.pad(
                bitmap, (0, _block_count(len(values)) * _BLOCK_BITS // 8 - len(bitmap))
            ).view("<u8")
            block_popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            )
            sections += [bitmap, np.cumsum(block_popcounts) - block_popcounts]
            values = np.compress(has_more_bits, values) >> width
    return b"".join(
        np.asarray(section, "<u8").tobytes() for section in (header, *sections)
    )


@dataclass(frozen=True)
class _Level:
    width: int
    chunks: np.ndarray
    marks: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        words = unaligned_uint64_view(self.chunks.view(np.uint8))[bit_offsets >> 3]
        return (words >> (bit_offsets & 7).view(np.uint64)).astype(np.uint32) & (
            1 << self.width
        ) - 1

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.marks.view(np.uint8)[indices >> 3] >> (indices & 7).astype(np.uint8)
            & 1
        ).view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index: the directory entry plus the popcount within the index's block."""
        blocks, block_offsets = np.divmod(indices, _BLOCK_BITS)
        bits_before = np.clip(
            block_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        preceding_flags = (
            self.marks.reshape(-1, _BLOCK_WORDS)[blocks] << 64 - bits_before
        )
        return (
            self.directory[blocks] + np.bitwise_count(preceding_flags).sum(axis=1)
        ).astype(np.int64)


class DirectCodes:
    """Zero-copy reader for encoded values in bytes or a memory map that accesses only the words a lookup needs."""

    def __init__(self, words: np.ndarray) -> None:
        level_headers = words[1 : 1 + 2 * int(words[0])].reshape(-1, 2).tolist()
        self._count = level_headers[0][1]
        self._levels = []
        remaining = words[1 + 2 * len(level_headers) :]
        for level, (width, count) in enumerate(level_headers, 1):
            num_blocks = _block_count(count) if level < len(level_headers) else 0
            *sections, remaining = np.split(
                remaining,
                np.cumsum(
                    [_chunk_words(count, width), num_blocks * _BLOCK_WORDS, num_blocks]
                ),
            )
            self._levels.append(_Level(width, *sections))

    def __len__(self) -> int:
        return self._count

    def _read(
        self, indices: np.ndarray, consecutive: bool, depth: int = 0
    ) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunks_at(indices)
        if depth + 1 < len(self._levels) and len(
            continued := np.flatnonzero(level.goes_on(indices))
        ):
            next_indices = (
                level.rank(indices[:1]) + np.arange(len(continued))
                if consecutive
                else level.rank(indices[continued])
            )
            values[continued] |= (
                self._read(next_indices, consecutive, depth + 1) << level.width
            )
        return values

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at arbitrary indices, in constant time per value."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self._count)):
            raise IndexError(f"places must lie in [0, {self._count})")
        return self._read(indices, consecutive=False)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values in the index range ``[start, stop)``, using one rank query per level."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"the range must lie in [0, {self._count}]")
        return self._read(np.arange(start, stop), consecutive=True)
