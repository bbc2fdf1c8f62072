"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009) and LCP arrays, for use on executors.

A suffix is *S-type* if it sorts before the suffix at the next position, and *L-type* otherwise. An *LMS* (leftmost
S-type) suffix is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, two linear scans induce
the order of all others.
"""

import numpy as np

from insightmill.functions.matrices import expand_ranges
from insightmill.llm.spans import run_starts, unaligned_uint64_view

_EMPTY = -1
# A scan vectorizes over all slots up to the next empty one. Runs shorter than this fall back to a scalar loop.
_SHORT_RUN_LENGTH = 48
_WORDS_PER_BATCH = 1 << 16


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The end of the text sorts before any symbol."""
    starts = run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], False), np.diff(starts, append=len(text))
    )


def _induce_pass(
    slots: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan ``slots`` and insert each suffix's predecessor at the head of its bucket in ``prev_buckets``, if any."""
    pos, lookahead = 0, _SHORT_RUN_LENGTH
    slots_view, heads_view, buckets_view = map(memoryview, (slots, heads, prev_buckets))
    while pos < len(slots):
        chunk = slots[pos : pos + lookahead]
        min_idx = int(chunk.argmin())
        num_filled = min_idx if chunk[min_idx] == _EMPTY else len(chunk)
        lookahead = 2 * max(num_filled, _SHORT_RUN_LENGTH)
        if num_filled < _SHORT_RUN_LENGTH:
            for suffix in slots_view[pos : pos + lookahead]:
                if (bucket := buckets_view[suffix]) != _EMPTY:
                    slots_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
            pos += lookahead
            continue
        buckets = prev_buckets.take(chunk[:num_filled])
        order = buckets.argsort(kind="stable")[np.count_nonzero(buckets == _EMPTY) :]
        buckets = buckets.take(order)
        ranks = np.arange(len(order))
        group_starts = ranks.copy()
        group_starts[1:] *= buckets[1:] != buckets[:-1]
        target_slots = heads.take(buckets) + ranks - np.maximum.accumulate(group_starts)
        slots[target_slots] = chunk.take(order) - 1
        np.maximum.at(heads, buckets, target_slots + 1)
        pos += num_filled


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Return all suffixes in the order induced by ``lms_suffixes``."""
    alphabet_size = int(text.max()) + 1
    l_counts, s_counts = (
        np.bincount(2 * text + is_s_type, minlength=2 * alphabet_size).reshape(-1, 2).T
    )
    lms_counts = np.bincount(text[lms_suffixes], minlength=alphabet_size)
    l_ends = np.cumsum(l_counts)

    # Forward scan: each bucket holds its L-type suffixes, then its LMS suffixes. The end of the text induces the last
    # suffix.
    slots = np.full(l_ends[-1] + len(lms_suffixes), _EMPTY, np.int32)
    slots[l_ends[text[lms_suffixes]] + np.arange(len(lms_suffixes))] = lms_suffixes
    is_l_slot = slots == _EMPTY
    heads = l_ends - l_counts + np.cumsum(lms_counts) - lms_counts
    slots[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1
    _induce_pass(
        slots, heads, np.insert(np.where(is_s_type, _EMPTY, text)[:-1], 0, _EMPTY)
    )

    # Backward scan, run as a forward scan of the reversed array: each bucket holds its S-type suffixes, then its
    # L-type suffixes.
    sizes = np.column_stack([s_counts, l_counts])[::-1].ravel()
    reversed_slots = np.full(len(text), _EMPTY, np.int32)
    reversed_slots[np.repeat(np.tile([False, True], alphabet_size), sizes)] = slots[
        is_l_slot
    ][::-1]
    heads = (np.cumsum(sizes) - sizes)[-2::-2].copy()
    _induce_pass(
        reversed_slots,
        heads,
        np.insert(np.where(is_s_type, text, _EMPTY)[:-1], 0, _EMPTY),
    )
    return reversed_slots[::-1]


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to sorted substrings, so that equal substrings share a rank."""
    differs = np.append(False, lengths[1:] != lengths[:-1])
    same_length_idx = np.flatnonzero(~differs)[1:]
    pair_idx, positions = expand_ranges(
        starts[same_length_idx], starts[same_length_idx] + lengths[same_length_idx]
    )
    shifts = starts[same_length_idx - 1] - starts[same_length_idx]
    differs[
        same_length_idx[
            pair_idx[
                text.take(positions) != text.take(positions + shifts.take(pair_idx))
            ]
        ]
    ] = True
    return np.cumsum(differs, dtype=np.int32)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order, for fewer than 2^30 bytes or small non-negative integers."""
    if not len(text):
        return np.empty(0, np.int32)
    text = text.astype(np.int16 if text.max() < 1 << 14 else np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] > is_s_type[:-1])
    lms_suffixes = np.flatnonzero(is_lms)

    # Inducing from LMS suffixes ordered by first symbol sorts the LMS substrings (from one LMS position to the next).
    initial_order = _induced_sort(
        text, is_s_type, lms_suffixes[text[lms_suffixes].argsort(kind="stable")]
    )
    if len(lms_suffixes) < 2:
        return initial_order
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms.take(initial_order)]
    ]
    reduced_text = np.empty(len(lms_order), np.int32)
    reduced_text[lms_order] = _rank_substrings(
        text,
        lms_suffixes[lms_order],
        np.append(np.diff(lms_suffixes) + 1, 0)[lms_order],
    )
    if reduced_text[lms_order[-1]] + 1 < len(lms_order):
        lms_order = build_suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, lms_suffixes[lms_order])


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair in bytes. Long matches are compared in growing strides."""
    words = unaligned_uint64_view(np.append(data, np.zeros(8, np.uint8)))
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int64)
    active, stride = np.arange(len(left_starts)), 1
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(stride)
        left, right = (
            words[np.minimum(starts[active, None] + offsets, len(data))]
            for starts in (left_starts, right_starts)
        )
        first_mismatch = (left != right).argmax(axis=1)
        diff_bits = (left ^ right)[np.arange(len(active)), first_mismatch]
        lengths[active] += np.where(
            diff_bits,
            8 * first_mismatch + np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8,
            8 * stride,
        )
        active = active[(diff_bits == 0) & (lengths[active] < max_lengths[active])]
        stride = min(2 * stride, _WORDS_PER_BATCH // (len(active) + 1) + 1)
    return np.minimum(lengths, max_lengths)


def build_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the longest common prefix (LCP) length of each suffix and its ``suffix_array`` predecessor.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at the previous text
    position. Only irreducible values are computed by comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.full(len(data), len(data), np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(len(data), bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[1:] - 1)
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(len(data), np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(data), dtype=np.int32)
