"""A small neural network that predicts a word from its left and right context.

The context embeddings pass through one hidden layer into a class-factored softmax (Goodman, 2001),
which predicts the word's frequency class and then the word within that class. This gives exactly
normalized probabilities at a fraction of the cost of a full softmax.

Context words that share a vocabulary id are distinguished by a second, hash-indexed embedding.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rackgauge.llm.arrays import Ragged

# Text is processed in chunks of consecutive words, with embeddings looked up once per chunk.
_CHUNK_WORDS = 64
_INITIAL_ACCUMULATOR_VALUE = 1.0


class _Layers(NamedTuple):
    """Per-layer views into a flat vector. The last hidden unit is fixed at 1 for output biases."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    classes: np.ndarray
    words: np.ndarray
    hashed: np.ndarray


@dataclass(frozen=True)
class NetworkShape:
    """Layer sizes and training hyperparameters. ``reach`` is the number of context words per side."""

    reach: int = 2
    embedding_size: int = 8
    hidden_size: int = 16
    n_classes: int = 32
    batch_words: int = 4096
    learning_rate: float = 0.1
    n_hashed: int = 2**16


class WindowNetwork:
    """Context window model over zero-based word ids whose frequencies are ``counts``.

    The *state* is a flat vector: all parameters, followed by their accumulated squared gradients.
    The optional ``hashes`` holds a hash per input word, or -1 if it needs no hashed embedding.
    """

    def __init__(self, counts: np.ndarray, shape: NetworkShape) -> None:
        self.shape, self._counts = shape, counts
        self._edge = len(counts)
        sqrt_counts = np.sqrt(counts)
        bins = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            * shape.n_classes
            // sqrt_counts.sum()
        )
        _, class_starts, self._class_of = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self._class_bounds = np.append(class_starts, len(counts))
        self._sizes = _Layers(
            embeddings=(len(counts) + 1, shape.embedding_size),
            hidden=(2 * shape.reach * shape.embedding_size, shape.hidden_size),
            hidden_bias=(1, shape.hidden_size),
            classes=(len(class_starts), shape.hidden_size),
            words=(len(counts), shape.hidden_size),
            hashed=(shape.n_hashed, shape.embedding_size),
        )
        self._ends = np.cumsum([rows * columns for rows, columns in self._sizes])

    def initial_state(self) -> np.ndarray:
        """Return a state initialized to predict the unigram distribution."""
        state = np.zeros((2, self._ends[-1]), np.float32)
        state[1] = _INITIAL_ACCUMULATOR_VALUE
        layers = self._layers(state[0])
        rng = np.random.default_rng(0)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        class_counts = np.bincount(self._class_of, self._counts)
        layers.classes[:, -1] = np.log(class_counts / class_counts.sum())
        layers.words[:, -1] = np.log(self._counts / class_counts[self._class_of])
        return state.ravel()

    def train(
        self, state: np.ndarray, texts: Ragged, hashes: np.ndarray | None = None
    ) -> None:
        """Run one Adagrad epoch over shuffled chunks of the texts, updating ``state`` in place."""
        parameters, accum = state.reshape(2, -1)
        gradient = np.zeros_like(parameters)
        layers = self._layers(parameters)
        gradients = self._layers(gradient)
        hashed_accum = self._layers(accum).hashed
        dense = slice(self._ends[-2])
        chunks, buckets, _ = self._stretches(texts, hashes)
        for batch in self._batches(np.random.default_rng(0).permutation(len(chunks))):
            active = buckets[batch]
            self._predict(layers, chunks[batch], active, gradients)
            self._step(parameters[dense], accum[dense], gradient[dense])
            # Use a sparse update, since a batch touches few of the hashed embeddings.
            active = active[active >= 0]
            rows = [
                a.take(active, axis=0)
                for a in (layers.hashed, hashed_accum, gradients.hashed)
            ]
            self._step(*rows)
            layers.hashed[active], hashed_accum[active], _ = rows
            gradient[dense] = gradients.hashed[active] = 0

    def log_probabilities(
        self, state: np.ndarray, texts: Ragged, hashes: np.ndarray | None = None
    ) -> Ragged:
        """Return the natural log-probability of each word given its context."""
        layers = self._layers(state.reshape(2, -1)[0])
        chunks, buckets, positions = self._stretches(texts, hashes)
        batches = self._batches(np.arange(len(chunks)))
        log_probs = [
            self._predict(layers, chunks[batch], buckets[batch]) for batch in batches
        ]
        return Ragged(np.concatenate(log_probs)[positions], texts.offsets)

    def _step(
        self, parameters: np.ndarray, accum: np.ndarray, gradient: np.ndarray
    ) -> None:
        scale = np.square(gradient)
        accum += scale
        gradient /= np.sqrt(accum, out=scale)
        gradient *= self.shape.learning_rate
        parameters -= gradient

    def _layers(self, vector: np.ndarray) -> _Layers:
        parts = np.split(vector, self._ends[:-1])
        return _Layers(*(part.reshape(size) for part, size in zip(parts, self._sizes)))

    def _batches(self, chunk_indices: np.ndarray) -> list[np.ndarray]:
        batch_size = max(self.shape.batch_words // _CHUNK_WORDS, 1)
        return np.split(
            chunk_indices, range(batch_size, len(chunk_indices), batch_size)
        )

    def _stretches(
        self, texts: Ragged, hashes: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Concatenate the texts with padding between them and split into overlapping chunks.

        Returns the word id chunks, the matching hash bucket chunks, and each word's position.
        """
        radius = self.shape.reach
        positions = np.arange(len(texts.values)) + radius * texts.owners
        n_chunks = (len(positions) + radius * len(texts)) // _CHUNK_WORDS + 1
        dtype = np.min_scalar_type(self._edge)
        padded = np.full(n_chunks * _CHUNK_WORDS + 2 * radius, self._edge, dtype)
        padded[positions + radius] = texts.values
        buckets = np.full(len(padded), -1, np.int32)
        if hashes is not None:
            buckets[positions + radius] = np.where(
                hashes < 0, -1, hashes % self.shape.n_hashed
            )
        views = (
            sliding_window_view(a, _CHUNK_WORDS + 2 * radius) for a in (padded, buckets)
        )
        return *(view[::_CHUNK_WORDS] for view in views), positions

    def _predict(
        self,
        layers: _Layers,
        chunks: np.ndarray,
        buckets: np.ndarray,
        gradients: _Layers | None = None,
    ) -> np.ndarray:
        """Return the log-probabilities of the center words.

        If given, ``gradients`` receives the gradients of the total negative log-likelihood.
        """
        radius = self.shape.reach
        dim = self.shape.embedding_size
        shifts = [
            slice(offset, offset + _CHUNK_WORDS) for offset in range(2 * radius + 1)
        ]
        targets = chunks[:, shifts.pop(radius)].ravel()
        order = np.argsort(targets, kind="stable")[
            : np.count_nonzero(targets != self._edge)
        ]
        words = targets[order].astype(np.int64)

        is_hashed = buckets >= 0
        embedded = layers.embeddings.take(chunks, axis=0)
        embedded += layers.hashed.take(buckets, axis=0) * is_hashed[..., None]
        context = np.concatenate([embedded[:, shift] for shift in shifts], axis=2)
        context = context.reshape(len(targets), -1)
        hidden = np.tanh(
            (context @ layers.hidden).take(order, axis=0) + layers.hidden_bias
        )
        hidden[:, -1] = 1

        training = gradients is not None
        log_probs, d_logits = _softmax(
            layers.classes, hidden, self._class_of[words], training
        )
        if training:
            gradients.classes[:] = d_logits @ hidden
            d_hidden = d_logits.T @ layers.classes
        row_bounds = np.searchsorted(words, self._class_bounds).tolist()
        for (start, end), rows in zip(
            pairwise(self._class_bounds.tolist()), pairwise(row_bounds)
        ):
            if end - start == 1 or rows[0] == rows[1]:
                continue
            rows = slice(*rows)
            weights = layers.words[start:end]
            word_log_probs, d_logits = _softmax(
                weights, hidden[rows], words[rows] - start, training
            )
            log_probs[rows] += word_log_probs
            if training:
                np.matmul(d_logits, hidden[rows], out=gradients.words[start:end])
                d_hidden[rows] += d_logits.T @ weights

        if training:
            d_preactivation = np.zeros(
                (len(targets), self.shape.hidden_size), np.float32
            )
            d_preactivation[order] = d_hidden * (1 - hidden * hidden)
            gradients.hidden[:] = context.T @ d_preactivation
            gradients.hidden_bias[:] = (
                np.ones(len(d_preactivation), np.float32) @ d_preactivation
            )
            d_embedded = np.zeros_like(embedded)
            for shift, weights in zip(shifts, np.split(layers.hidden, len(shifts))):
                d_embedded[:, shift] += (d_preactivation @ weights.T).reshape(
                    len(chunks), -1, dim
                )
            flat_idx = chunks.reshape(-1, 1).astype(np.int64) * dim + np.arange(dim)
            np.add.at(
                gradients.embeddings.ravel(), flat_idx.ravel(), d_embedded.ravel()
            )
            flat_idx = buckets[is_hashed].reshape(-1, 1).astype(
                np.int64
            ) * dim + np.arange(dim)
            d_embedded = d_embedded.reshape(-1, dim).compress(is_hashed.ravel(), axis=0)
            np.add.at(gradients.hashed.ravel(), flat_idx.ravel(), d_embedded.ravel())

        result = np.zeros(len(targets), np.float32)
        result[order] = log_probs
        return result


def _softmax(
    weights: np.ndarray, hidden: np.ndarray, targets: np.ndarray, return_grad: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each row's target log-probability and, optionally, the loss gradient of the logits."""
    logits = weights @ hidden.T
    logits -= logits.max(axis=0)
    flat_idx = targets * len(hidden) + np.arange(len(hidden))
    target_logits = logits.take(flat_idx)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if return_grad:
        logits *= 1 / sum_exp
        logits.ravel()[flat_idx] -= 1
    return target_logits - np.log(sum_exp), logits if return_grad else None
