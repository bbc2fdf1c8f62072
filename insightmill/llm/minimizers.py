"""Anchors of fixed-length byte strings (Roberts and others, 2004), for use inside tasks.

A *window* is a string of a given length at some place in a text. Its anchor is the lowest hash of its shorter
substrings. Equal windows have equal anchors wherever they stand, and neighbouring windows mostly share theirs, so a
few rows per hundred bytes tell which windows could be repeats.
"""

from collections.abc import Iterator

import numpy as np

from insightmill.llm.spans import run_starts, mix64, unaligned_uint64_view

# Windows are taken this many at a time, which keeps the arrays in the processor's cache.
WINDOWS_PER_BATCH = 1 << 15


def _substring_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A 64-bit hash of every substring of ``length`` bytes."""
    covered = min(length, 8)
    words = unaligned_uint64_view(
        np.append(data, np.zeros(8 - covered, np.uint8))
    ) << np.uint64(64 - 8 * covered)
    hashes = mix64(words + np.uint64(seed + 1))
    while covered < length:
        step = min(covered, length - covered)
        covered += step
        factor = mix64(np.array([covered], np.uint64)) | np.uint64(1)
        hashes = hashes[:-step] * factor[0] + hashes[step:]
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int, seed: int = 0
) -> Iterator[tuple[np.ndarray, ...]]:
    """The runs of neighbouring windows with one anchor, in the texts ``data[offsets[i]:offsets[i + 1]]``.

    Yields arrays of the run's text, its first window's start in that text, its number of windows, its anchor, and
    whether the anchor stands at several places within the run. Every window is in exactly one run.
    """
    mask = np.uint64((1 << (WINDOWS_PER_BATCH + window).bit_length()) - 1)
    window_stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    borders = np.column_stack([offsets[:-1], window_stops]).ravel()
    for base in range(
        int(offsets[0]), int(offsets[-1]) - window + 1, WINDOWS_PER_BATCH
    ):
        stop = min(base + WINDOWS_PER_BATCH + window - 1, offsets[-1])
        hashes = _substring_hashes(data[base:stop], anchor_bytes, seed)

        # With its place in the low bits, the minimum also tells where it is, and the leftmost of equals wins.
        lowest = _sliding_minima(
            hashes & ~mask | np.arange(len(hashes), dtype=np.uint64),
            window - anchor_bytes + 1,
        )
        begins = np.append(True, lowest[1:] != lowest[:-1])
        begins[
            borders[slice(*borders.searchsorted([base, base + len(lowest)]))] - base
        ] = True
        firsts = np.flatnonzero(begins)
        texts = offsets.searchsorted(base + firsts, "right") - 1
        inside = base + firsts < window_stops[texts]
        texts = texts[inside]
        sizes = np.diff(firsts, append=len(lowest))[inside]
        firsts = firsts[inside]
        anchors = hashes[lowest[firsts] & mask]
        runs = run_starts(texts, anchors)
        starts = base + firsts[runs] - offsets[texts[runs]]
        yield texts[runs], starts, np.add.reduceat(sizes, runs), anchors[runs], np.diff(
            runs, append=len(texts)
        ) > 1
