"""A one-layer causal self-attention language model in NumPy, cheap enough to run on a full corpus.

The network predicts the class of the next subword, and corpus counts give the subword's probability
within its class (Goodman, 2001). This yields a normalised distribution over the vocabulary with
only a small softmax. The embeddings serve as keys and values: with one head, the key projection can
be absorbed into the query projection, and the value projection into the next layer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spendrisk.llm.attention_pass import Architecture, ForwardBackwardPass, Weights
from spendrisk.llm.blocks import lengths_to_offsets, segment_sums, concat_ranges

_WINDOWS_PER_BATCH = 96
_ADAM_DECAYS, _ADAM_EPSILON = (0.9, 0.99), 1e-8


@dataclass(frozen=True)
class AttentionModel:
    """The model's non-trainable state. The EOS and padding ids follow the subword ids."""

    shape: Architecture
    input_of: np.ndarray
    class_of: np.ndarray
    log10_unigram: np.ndarray
    class_prior: np.ndarray

    @classmethod
    def from_counts(
        cls, arch: Architecture, counts: np.ndarray, starts_word: np.ndarray
    ) -> Self:
        """Build the class and embedding lookups from subword counts, with the EOS count last.

        Word-initial and continuation subwords are binned separately by frequency. The most
        frequent subwords get their own embedding, and the rest share their class's embedding.
        """
        unigram = (counts + 0.5) / (counts + 0.5).sum()
        ranked = np.argsort(-counts[:-1], kind="stable")
        n_bins = (arch.n_classes - 1) // 2
        class_of = np.full(len(counts), 2 * n_bins)
        for is_initial in (False, True):
            members = ranked[starts_word[ranked] == is_initial]
            class_of[members] = is_initial * n_bins + _equal_mass_bins(
                unigram[members], n_bins
            )
        input_of = class_of.copy()
        frequent_ids = ranked[: arch.n_embedded]
        input_of[frequent_ids] = arch.n_classes + np.arange(len(frequent_ids))
        prior = np.bincount(class_of, unigram, arch.n_classes).astype(np.float32)
        padded_lookups = (
            np.append(lookup, lookup[-1]) for lookup in (input_of, class_of)
        )
        return cls(arch, *padded_lookups, np.append(np.log10(unigram), 0), prior)

    @property
    def end_id(self) -> int:
        return len(self.class_of) - 2

    def initial_parameters(self, rng: np.random.Generator) -> np.ndarray:
        """Return initial parameters that have a recency bias and reproduce the unigram model."""
        parameters = np.zeros(sum(np.prod(self._shapes(), axis=1)), np.float32)
        weights = self.weights(parameters)
        weights.embedding[:] = rng.normal(0, 0.5, weights.embedding.shape)
        weights.position_bias[:] = -np.log1p(np.maximum(self._distances(), 0))
        for matrix in (weights.from_current, weights.from_context):
            matrix[:] = rng.normal(0, self.shape.width**-0.5, matrix.shape)
        return parameters

    def weights(self, parameters: np.ndarray) -> Weights:
        views, start = [], 0
        for n_rows, n_columns in self._shapes():
            views.append(
                parameters[start : start + n_rows * n_columns].reshape(
                    n_rows, n_columns
                )
            )
            start += n_rows * n_columns
        return Weights(*views)

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of `context + 1` ids and each text's offsets into the windows.

        The last `stride` ids of a window are its targets. Every subword and each text's EOS is a
        target exactly once. Texts are left-padded with the EOS id and right-padded with the pad id.
        """
        lengths = np.diff(offsets)
        n_prefix = self.shape.overlap + 1
        stride = self.shape.stride
        n_windows = lengths // stride + 1
        padded_offsets = lengths_to_offsets(n_prefix + n_windows * stride)
        stream = np.full(padded_offsets[-1], self.end_id + 1, np.int32)
        stream[concat_ranges(padded_offsets[:-1], np.full(len(lengths), n_prefix))] = (
            self.end_id
        )
        stream[concat_ranges(padded_offsets[:-1] + n_prefix, lengths)] = ids
        stream[padded_offsets[:-1] + n_prefix + lengths] = self.end_id
        starts = (
            np.repeat(padded_offsets[:-1], n_windows)
            + concat_ranges(0, n_windows) * stride
        )
        return sliding_window_view(stream, self.shape.context + 1)[
            starts
        ], lengths_to_offsets(n_windows)

    def score(
        self, parameters: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each text, including its EOS token."""
        windows, window_offsets = self.windows(ids, offsets)
        weights = self.weights(parameters)
        mask = self.mask()
        window_scores = [
            self.log10_probabilities(weights, mask, batch, cached_pass).sum(axis=1)
            for batch, cached_pass in self._batches(windows, parameters.dtype)
        ]
        return segment_sums(np.concatenate(window_scores), window_offsets)

    def train(
        self, parameters: np.ndarray, windows: np.ndarray, lr: float
    ) -> np.ndarray:
        """Return the parameters after one Adam epoch, decaying the learning rate linearly to 0."""
        parameters, mask = parameters.copy(), self.mask()
        gradient, exp_avg, exp_avg_sq = np.zeros((3, len(parameters)), parameters.dtype)
        weights = self.weights(parameters)
        grads = self.weights(gradient)
        beta1, beta2 = _ADAM_DECAYS
        for step, (batch, cached_pass) in enumerate(
            self._batches(windows, parameters.dtype), start=1
        ):
            self.differentiate(weights, mask, batch, grads, cached_pass)
            # Moments of unused embeddings would otherwise decay into slow subnormal numbers.
            gradient += _ADAM_EPSILON**2
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient * gradient - exp_avg_sq)
            lr_decay = 1 - (step - 1) * _WINDOWS_PER_BATCH / len(windows)
            step_size = lr * lr_decay * (1 - beta2**step) ** 0.5 / (1 - beta1**step)
            parameters -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + _ADAM_EPSILON)
        return parameters

    def mask(self) -> np.ndarray:
        """Return the additive causal mask, which blocks attention to future positions."""
        return np.where(self._distances() < 0, -np.inf, 0).astype(np.float32)

    def log10_probabilities(
        self,
        weights: Weights,
        mask: np.ndarray,
        windows: np.ndarray,
        cached_pass: ForwardBackwardPass | None = None,
    ) -> np.ndarray:
        """Return the log10 probability of each target in each window, or 0 for padding."""
        inputs, targets = self._split(windows)
        network = cached_pass or self._new_pass(windows, weights.output.dtype)
        ratios = network.gains(weights, mask, inputs, self.class_of.take(targets))
        log_probs = self.log10_unigram.take(targets) + np.log10(ratios) * (
            targets <= self.end_id
        )
        return log_probs.reshape(len(windows), -1)

    def differentiate(
        self,
        weights: Weights,
        mask: np.ndarray,
        windows: np.ndarray,
        grads: Weights,
        cached_pass: ForwardBackwardPass | None = None,
    ) -> None:
        """Write the gradient of the windows' negative log-likelihood, in nats, into `grads`."""
        inputs, targets = self._split(windows)
        classes = self.class_of.take(targets)
        loss_mask = targets <= self.end_id
        network = cached_pass or self._new_pass(windows, weights.output.dtype)
        network.differentiate(weights, mask, inputs, classes, loss_mask, grads)

    def _batches(
        self, windows: np.ndarray, dtype: np.dtype
    ) -> Iterator[tuple[np.ndarray, ForwardBackwardPass]]:
        """Yield each batch with its `ForwardBackwardPass`. Full batches reuse one instance."""
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = windows[start : start + _WINDOWS_PER_BATCH]
            if start == 0 or len(batch) < _WINDOWS_PER_BATCH:
                network = self._new_pass(batch, dtype)
            yield batch, network

    def _new_pass(self, windows: np.ndarray, dtype: np.dtype) -> ForwardBackwardPass:
        return ForwardBackwardPass(self.shape, self.class_prior, len(windows), dtype)

    def _split(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split windows into input embedding indices and flattened target ids."""
        targets = windows[:, self.shape.overlap + 1 :].astype(np.intp).ravel()
        return self.input_of.take(windows[:, :-1]), targets

    def _distances(self) -> np.ndarray:
        positions = np.arange(self.shape.context)
        return positions[self.shape.overlap :, None] - positions

    def _shapes(self) -> list[tuple[int, int]]:
        arch = self.shape
        return [
            (arch.n_classes + arch.n_embedded, arch.width),
            (arch.width, arch.width),
            (arch.stride, arch.context),
            (arch.hidden, arch.width),
            (arch.hidden, arch.width),
            (arch.hidden, arch.n_classes),
        ]


def _equal_mass_bins(masses: np.ndarray, n_bins: int) -> np.ndarray:
    """Greedily bin descending masses, giving each bin an equal share of the remaining mass."""
    cdf = np.cumsum(masses)
    bins = np.zeros(len(masses), np.int64)
    start = 0
    for bins_left in range(n_bins, 1, -1):
        if start < len(masses):
            binned = cdf[start] - masses[start]
            start = max(
                start + 1, np.searchsorted(cdf, binned + (cdf[-1] - binned) / bins_left)
            )
            bins[start:] += 1
    return bins
