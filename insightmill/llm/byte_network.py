"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Each chunk goes through a byte embedding, a 1D convolution, global max
pooling and a dense layer to produce a chunk logit. The text's logit is the mean of its chunk logits, so every byte
contributes and activation memory does not depend on text length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from insightmill.functions.matrices import expand_ranges, sum_rows_by
from insightmill.llm.spans import concat_text_bytes

CHUNK_BYTES = 64
FILTER_BYTES = 8
EMBEDDING_SIZE = 6
FILTERS = 32
HIDDEN_UNITS = 16

# Each training step uses BATCH_SIZE samples, each made of DRAWS chunks from one text.
BATCH_SIZE = 48
DRAWS = 8

# Adjacent chunks overlap so that every window of FILTER_BYTES bytes falls entirely within a chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
# This byte never occurs in UTF-8.
_PADDING = 0xFF
_CHUNKS_PER_STEP = 128


class Chunks:
    """Overlapping fixed-size byte chunks for a batch of texts.

    The last chunk is aligned to the end of its text, so only texts shorter than one chunk are padded.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._data, offsets = concat_text_bytes(texts)
        starts = offsets[:-1].astype(np.int64)
        stops = offsets[1:] - 1
        last_offsets = np.maximum(stops - starts - CHUNK_BYTES, 0)
        self.counts = -(-last_offsets // _STRIDE) + 1
        self.owners, chunk_indices = expand_ranges(
            np.zeros_like(self.counts), self.counts
        )
        self._starts = starts[self.owners] + np.minimum(
            chunk_indices * _STRIDE, last_offsets[self.owners]
        )
        self._stops = stops[self.owners]

    def take(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the bytes of the selected chunks, one chunk per row."""
        positions = self._starts[indices, None] + np.arange(CHUNK_BYTES)
        return np.where(
            positions < self._stops[indices, None],
            self._data.take(positions, mode="clip"),
            _PADDING,
        )

    def draw(
        self, text_index: int, num_samples: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Draw stratified samples of a text, each with one random chunk from each of ``DRAWS`` equal segments."""
        fractions = (np.arange(DRAWS) + rng.random((num_samples, DRAWS))) / DRAWS
        return self.take(
            self.owners.searchsorted(text_index)
            + (fractions.ravel() * self.counts[text_index]).astype(np.int64)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ByteNetwork(NamedTuple):
    """The network's weights, or arrays of the same shapes, such as gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random weights with a zero output layer, so every text gets probability 0.5."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        layers = [
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            *map(np.zeros, (HIDDEN_UNITS, HIDDEN_UNITS, 1)),
        ]
        return cls(*(layer.astype(np.float32) for layer in layers))

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and their filter activations, indexed by position and chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = (
            sliding_window_view(embedded, len(self.filters), axis=1)[
                :, ::EMBEDDING_SIZE
            ]
            .swapaxes(0, 1)
            .copy()
        )
        return windows, (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            _STRIDE, len(chunks), -1
        )

    def _vote(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.dense + self.dense_bias)
        return hidden, hidden @ self.output + self.output_bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks = Chunks(texts)
        batches = (
            slice(start, start + _CHUNKS_PER_STEP)
            for start in range(0, len(chunks.owners), _CHUNKS_PER_STEP)
        )
        chunk_logits = [
            self._vote(self._convolve(chunks.take(batch))[1].max(axis=0))[1]
            for batch in batches
        ]
        return _sigmoid(
            np.bincount(chunks.owners, np.concatenate(chunk_logits)) / chunks.counts
        )

    def gradient(
        self, samples: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteNetwork"]:
        """Return the mean cross-entropy loss and its gradient for samples with the same number of chunks each."""
        chunks = samples.reshape(-1, CHUNK_BYTES)
        windows, activations = self._convolve(chunks)
        pooled = activations.max(axis=0)
        hidden, chunk_logits = self._vote(pooled)
        logits = chunk_logits.reshape(len(samples), -1).mean(axis=1)

        grad_logits = np.repeat(
            (_sigmoid(logits) - labels) / len(chunks), samples.shape[1]
        ).astype(chunk_logits.dtype)
        grad_dense = grad_logits[:, None] * self.output * (1 - hidden**2)
        grad_pooled = grad_dense @ self.dense.T
        # Max pooling backpropagates only through the window with each filter's highest activation.
        max_positions = (activations == pooled).argmax(axis=0)
        rows = np.arange(len(chunks))[:, None]
        grad_filters = np.einsum(
            "cfw,cf->wf", windows[max_positions, rows], grad_pooled
        )
        window_bytes = (
            sliding_window_view(chunks, FILTER_BYTES, axis=1)[rows, max_positions]
            .ravel()
            .astype(np.intp)
        )
        grad_embedding = sum_rows_by(
            window_bytes,
            (grad_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE),
            256,
        )
        grads = (
            grad_embedding,
            grad_filters,
            pooled.T @ grad_dense,
            grad_dense.sum(0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        )
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), ByteNetwork(
            *grads
        )


def fit(
    samples: np.ndarray, labels: np.ndarray, num_steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on shuffled mini-batches of labelled text samples."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in network] for _ in range(2)
    )
    batches = np.resize(
        rng.permutation(len(samples)), (num_steps if len(samples) else 0, BATCH_SIZE)
    )
    for step, batch_indices in enumerate(batches, 1):
        learning_rate = (
            0.02
            * (1 - step / (num_steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        _, grads = network.gradient(samples[batch_indices], labels[batch_indices])
        for layer, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            layer -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
