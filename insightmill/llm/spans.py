"""Vectorized NumPy tokenization and n-gram hashing for use on executors. No per-word Python objects are created."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from insightmill.functions.matrices import expand_ranges

CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ values >> 30) * _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size exceeds ``max_size`` by at most the size of one element."""
    starts = run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // max_size).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``max_bytes`` bytes to bound memory usage. Individual texts are never split."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def unaligned_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 that starts at byte ``i``."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:stop]`` by summing the hashes of its 8-byte blocks."""
    blocks = unaligned_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))

    def hash_block(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _GOLDEN
        )

    lengths = stops - starts
    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, block_idx = expand_ranges(
        np.ones(len(long_spans), np.int64), (lengths[long_spans] + 7) // 8
    )
    span_idx = long_spans[span_idx]
    np.add.at(
        hashes,
        span_idx,
        hash_block(starts[span_idx] + 8 * block_idx, lengths[span_idx] - 8 * block_idx),
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Word ``i`` is ``data[starts[i]:stops[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram. A text with 1 to ``n - 1`` words yields one n-gram."""
        remaining_words = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(self.hashes)
        )
        ngram_hashes = self.hashes.copy()
        for offset in range(1, n):
            ngram_hashes *= _GOLDEN
            ngram_hashes[:-offset] += self.hashes[offset:] * (
                remaining_words[:-offset] > offset
            )
        is_ngram_start = remaining_words >= n
        is_ngram_start[self.bounds[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_ngram_start), mix64(ngram_hashes[is_ngram_start])


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each followed by a space, and the offset of each text."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = edges[::2].copy()
    stops = edges[1::2].copy()
    return Words(
        data,
        starts,
        stops,
        hash_spans(data, starts, stops),
        np.searchsorted(starts, offsets),
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    data, offsets = concat_text_bytes(pc.ascii_lower(texts))
    return _words_from_mask(
        data, offsets, (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    )


def extract_letter_words(texts: pa.Array, digits: bool = False) -> Words:
    """Tokenize into lowercased runs of Unicode letters and combining marks, including digits if ``digits`` is set."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    word_mask = data - ord("a") < 26
    if digits:
        word_mask |= data - ord("0") < 10
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_code_points = np.unique(code_points)
    is_word_char = [
        unicodedata.category(chr(code_point))[0] in ("LMN" if digits else "LM")
        for code_point in unique_code_points
    ]
    utf8_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    word_mask[non_ascii_idx] = np.repeat(
        np.array(is_word_char, bool)[np.searchsorted(unique_code_points, code_points)],
        utf8_widths,
    )
    return _words_from_mask(data, offsets, word_mask)


def find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find all matches of ``values`` in ``sorted_keys``, returning indices into ``values`` and ``sorted_keys``."""
    return expand_ranges(
        np.searchsorted(sorted_keys, values),
        np.searchsorted(sorted_keys, values, "right"),
    )
