"""Weighted acyclic automata over words, as numpy arrays, for use inside tasks.

An automaton holds a multiset of word sequences. Following a phrase from the start state, the weight of the last arc is
the number of sequences that begin with that phrase, so it is a transducer from phrases to their counts. States lie in
layers by their distance from the start, and every operation takes a whole layer in one array step.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from insightmill.functions.matrices import expand_ranges
from insightmill.llm.spans import run_starts

NO_WORD = -1


def build_alphabet(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order, and the label of each given word: its place among them."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order))
    return coded.dictionary.take(order), places[coded.indices.to_numpy()]


@dataclass(frozen=True)
class Grams:
    """Counted word sequences: row ``i`` of ``labels`` numbers ``words`` and is filled up with ``NO_WORD``."""

    words: pa.Array
    labels: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(
        sequences: pa.Array | pa.ChunkedArray, counts: np.ndarray | None = None
    ) -> "Grams":
        """From a column of word lists, each counted once unless ``counts`` says otherwise."""
        lengths = np.asarray(pc.list_value_length(sequences))
        words, flat = build_alphabet(
            pa.chunked_array(pc.list_flatten(sequences)).combine_chunks()
        )
        labels = np.full((len(lengths), lengths.max(initial=0)), NO_WORD, np.int32)
        labels[np.arange(labels.shape[1]) < lengths[:, None]] = flat
        return Grams(
            words, labels, np.ones(len(lengths), np.int64) if counts is None else counts
        )

    def sequences(self) -> pa.ListArray:
        """The rows as a column of word lists."""
        used = self.labels != NO_WORD
        offsets = np.append(0, np.cumsum(used.sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.words.take(self.labels[used]))

    def __getitem__(self, rows: slice | np.ndarray) -> "Grams":
        return Grams(self.words, self.labels[rows], self.counts[rows])

    def sorted(self) -> "Grams":
        """The distinct rows in lexicographic order. As many columns as fit are packed into one sort key."""
        base = len(self.words) + 1
        keys = np.zeros(len(self.counts), np.int64)
        room = 1
        for column in self.labels.T:
            if room * base >= 1 << 63:
                distinct, keys = np.unique(keys, return_inverse=True)
                room = len(distinct)
            keys = keys * base + (column + 1)
            room = room * base
        order = keys.argsort()
        runs = run_starts(keys[order])
        return Grams(
            self.words,
            self.labels.take(order[runs], axis=0),
            np.add.reduceat(self.counts[order], runs),
        )

    def cut(self, borders: Sequence[Sequence[str]]) -> Iterator[tuple[int, "Grams"]]:
        """Number and rows of the non-empty ranges of sorted rows; each of the sorted ``borders`` starts a new one."""

        @lru_cache(None)
        def locate(word: str) -> tuple[int, bool]:
            label = bisect_left(self.words, word, key=pa.StringScalar.as_py)
            return label, label < len(self.words) and self.words[label].as_py() == word

        def first_row(border: Sequence[str]) -> int:
            low, high = 0, len(self.labels)
            for column, word in zip(self.labels.T, border):
                if low < high:
                    label, known = locate(word)
                    low, high = (
                        bisect_left(column, wanted, low, high)
                        for wanted in (label, label + known)
                    )
            return low

        ends = [0, *map(first_row, borders), len(self.labels)]
        return (
            (number, self[low:high])
            for number, (low, high) in enumerate(zip(ends, ends[1:]))
            if low < high
        )


class Layer(NamedTuple):
    """The arcs that leave the states of one layer, by state and label; state ``s`` has the next ``fanouts[s]`` of them.

    State 0 has no arcs in any layer, and the start is state 1 of the first.
    """

    fanouts: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For all arcs that leave the given states: the place of the state, and the arc."""
        stops = np.cumsum(self.fanouts, dtype=np.int64)[states]
        return expand_ranges(stops - self.fanouts[states], stops)


def _minimize_layer(
    first_arcs: np.ndarray, arcs: np.ndarray
) -> tuple[Layer, np.ndarray]:
    """A layer in which states with equal rows of ``arcs`` (label, weight, target) are one, and what each became."""
    bounds = np.append(first_arcs, len(arcs))
    buffers = [None, pa.py_buffer(bounds * 3 * arcs.itemsize), pa.py_buffer(arcs)]
    register = pa.Array.from_buffers(
        pa.large_binary(), len(first_arcs), buffers
    ).dictionary_encode()
    offsets = (
        np.frombuffer(
            register.dictionary.buffers()[1], np.int64, len(register.dictionary) + 1
        )
        // arcs.itemsize
    )
    kept = np.frombuffer(
        register.dictionary.buffers()[2], arcs.dtype, offsets[-1]
    ).reshape(-1, 3)
    return (
        Layer(np.diff(offsets // 3, prepend=0), *kept.T),
        register.indices.to_numpy() + 1,
    )


@dataclass(frozen=True)
class Automaton:
    """A deterministic automaton whose labels are places in the sorted ``words``."""

    words: pa.Array
    layers: list[Layer]

    @staticmethod
    def from_sorted(grams: Grams) -> "Automaton":
        """The automaton of sorted rows, by the incremental construction of Daciuk and others (2000).

        Each row adds arcs only beyond the prefix that it shares with the row before. States are then frozen from the
        last layer back, each being replaced by an equal one if its layer's register has one.
        """
        has_word = (grams.labels != NO_WORD).T
        departs = np.ones((len(has_word) + 1, len(grams.counts)), bool)
        departs[0, 1:] = False
        departs[1:, 1:] = np.logical_or.accumulate(
            (grams.labels[1:] != grams.labels[:-1]).T
        )
        layers = []
        states = np.zeros(len(grams.counts), np.int32)
        for depth in reversed(np.flatnonzero(has_word.any(axis=1))):
            rows = np.flatnonzero(departs[depth + 1] & has_word[depth])
            weights = np.add.reduceat(grams.counts * has_word[depth], rows)
            kind = np.int32 if weights.max() < 1 << 31 else np.int64
            arcs = np.stack(
                [grams.labels[rows, depth], weights, states[rows]], axis=1, dtype=kind
            )
            makers = np.maximum.accumulate(np.arange(len(states)) * departs[depth])[
                rows
            ]
            first_arcs = run_starts(makers)
            states = np.zeros_like(states)
            layer, states[makers[first_arcs]] = _minimize_layer(first_arcs, arcs)
            layers.insert(0, layer)
        return Automaton(grams.words, layers)

    def to_bytes(self) -> bytes:
        """The automaton, with only the words that it uses, as a compressed Arrow stream."""
        used, labels = np.unique(
            np.concatenate([layer.labels for layer in self.layers]), return_inverse=True
        )
        labels = np.split(
            labels, np.cumsum([len(layer.labels) for layer in self.layers])
        )
        arrays = [
            array
            for layer, own in zip(self.layers, labels)
            for array in layer._replace(labels=own)
        ]
        columns = [
            self.words.take(used),
            *(array.astype(np.min_scalar_type(array.max())) for array in arrays),
        ]
        lists = [
            pa.ListArray.from_arrays(np.array([0, len(column)], np.int32), column)
            for column in columns
        ]
        row = pa.record_batch(lists, list(map(str, range(len(lists)))))
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, row.schema, options=options) as stream:
            stream.write_batch(row)
        return sink.getvalue().to_pybytes()

    @staticmethod
    def from_bytes(content: bytes | pa.Buffer) -> "Automaton":
        """The reverse of ``to_bytes``."""
        row = pa.ipc.open_stream(
            content, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        words, *arrays = (column.values for column in row.columns)
        arrays, size = [array.to_numpy() for array in arrays], len(Layer._fields)
        return Automaton(
            words,
            [Layer(*arrays[at : at + size]) for at in range(0, len(arrays), size)],
        )

    def phrases(self, whole_only: bool = False) -> Grams:
        """Every path from the start with its count or, ``whole_only``, the counted sequences themselves."""
        paths = np.full((1, len(self.layers)), NO_WORD, np.int32)
        states = np.array([1])
        labels = [paths[:0]]
        counts = [np.zeros(0, np.int64)]
        for depth, layer in enumerate(self.layers):
            owners, arcs = layer.arcs_of(states)
            paths = paths[owners]
            states = layer.targets[arcs]
            weights = layer.weights[arcs].astype(np.int64)
            paths[:, depth] = layer.labels[arcs]
            if whole_only and depth:
                np.subtract.at(counts[-1], owners, weights)
            labels.append(paths)
            counts.append(weights)
        grams = Grams(self.words, np.concatenate(labels), np.concatenate(counts))
        return grams[grams.counts > 0]

    def compose(self, phrases: Grams) -> np.ndarray:
        """The count of each phrase, 0 if unknown: the output of its linear acceptor composed with the transducer."""
        own_labels = np.append(
            pc.index_in(phrases.words, self.words).fill_null(len(self.words)), NO_WORD
        )
        states = np.ones(len(phrases.counts), np.int64)
        counts = np.zeros(len(phrases.counts), np.int64)
        base = len(self.words) + 1
        for layer, column in zip(self.layers, phrases.labels.T):
            going = np.flatnonzero(column != NO_WORD)
            moves = (
                np.repeat(np.arange(len(layer.fanouts)) * base, layer.fanouts)
                + layer.labels
            )
            wanted = states[going] * base + own_labels[column[going]]
            arcs = np.minimum(moves.searchsorted(wanted), len(moves) - 1)
            matched = moves[arcs] == wanted
            states[going], counts[going] = (
                layer.targets[arcs] * matched,
                layer.weights[arcs] * matched,
            )
        return counts * (phrases.labels[:, len(self.layers) :] == NO_WORD).all(axis=1)


def union(automata: Sequence[Automaton], floor: int = 0) -> Automaton:
    """The automaton in which every phrase has the sum of its counts, by the subset construction.

    An arc that stays below ``floor`` is dropped, and all behind it is never looked at. The first and the last arc of
    each layer always stay, as the phrases on the edges of a prefix range may go on in the next range.
    """
    words, labels = build_alphabet(
        pa.concat_arrays([automaton.words for automaton in automata])
    )
    relabelled = np.split(
        labels, np.cumsum([len(automaton.words) for automaton in automata])
    )

    # Per input, its states that have been reached, and the state of the union that each of them is part of.
    reached = {
        number: (np.array([1]), np.array([1])) for number in range(len(automata))
    }
    layers, state_count = [], 2
    while reached := {number: pair for number, pair in reached.items() if len(pair[0])}:
        moves, weights, targets = [], [], []
        for number, (own, merged) in reached.items():
            layer = automata[number].layers[len(layers)]
            owners, arcs = layer.arcs_of(own)
            moves.append(
                merged[owners] * len(words) + relabelled[number][layer.labels[arcs]]
            )
            weights.append(layer.weights[arcs])
            targets.append(layer.targets[arcs])
        moves, merged_arcs = np.unique(np.concatenate(moves), return_inverse=True)
        sums = np.zeros(len(moves), np.int64)
        np.add.at(
            sums, merged_arcs, np.concatenate(weights, dtype=np.int64, casting="unsafe")
        )
        stays = sums >= floor
        stays[[0, -1]] = True
        new_states, (sources, labels) = np.cumsum(stays) * stays, np.divmod(
            moves[stays], len(words)
        )
        layers.append(
            Layer(
                np.bincount(sources, minlength=state_count),
                labels,
                sums[stays],
                new_states[stays],
            )
        )
        state_count = len(sources) + 1
        parts = np.split(new_states[merged_arcs], np.cumsum(list(map(len, targets))))
        for number, own, merged in zip(list(reached), targets, parts):
            goes_on = (own > 0) & (merged > 0)
            reached[number] = own[goes_on], merged[goes_on]
    return Automaton(words, layers)
