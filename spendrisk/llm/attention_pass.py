"""The forward and backward pass of one self-attention layer and a softmax over classes.

The network is small enough to be memory-bound, so each pass reuses cache-line-aligned buffers.
Targets are laid out as columns, because NumPy is fastest along long rows, and are processed in
groups small enough for BLAS to multiply without repacking them.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info

# np.exp2 is faster than np.exp, but only on CPUs where it is vectorised.
_HAS_VECTOR_EXP2 = "'current': 'AVX512" in str(opt_func_info("^exp2$", "float32"))
_POWER, _UNITS_PER_NAT = (
    (np.exp2, 1 / math.log(2)) if _HAS_VECTOR_EXP2 else (np.exp, 1.0)
)

_LOGIT_LIMIT = 40
_MIN_ODDS = math.exp(-_LOGIT_LIMIT)
_WINDOWS_PER_GROUP = 32
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Of a window's `context` subwords, the first `overlap` are history only."""

    context: int = 32
    overlap: int = 8
    width: int = 8
    hidden: int = 16
    n_classes: int = 64
    n_embedded: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context or self.n_classes < 3:
            raise ValueError(
                "the overlap must be shorter than the context, with 3 classes or more"
            )

    @property
    def stride(self) -> int:
        return self.context - self.overlap


class Weights(NamedTuple):
    """Matrix views into a flat parameter or gradient vector."""

    embedding: np.ndarray
    query: np.ndarray
    position_bias: np.ndarray
    from_current: np.ndarray
    from_context: np.ndarray
    output: np.ndarray


class ForwardBackwardPass:
    """Preallocated activation and gradient buffers, reused across batches of `n_windows`."""

    def __init__(
        self, arch: Architecture, prior: np.ndarray, n_windows: int, dtype: np.dtype
    ):
        self.shape, self.prior = arch, prior
        width = arch.width
        group_size = math.gcd(n_windows, _WINDOWS_PER_GROUP)
        n_groups = n_windows // group_size
        n_columns = group_size * arch.stride

        def alloc_per_target(n_rows: int) -> np.ndarray:
            return _aligned_zeros((n_groups, n_rows, n_columns), dtype)

        def alloc_per_position(n_values: int) -> np.ndarray:
            return _aligned_zeros((n_groups, group_size, arch.context, n_values), dtype)

        # Append a 1 to each embedding so the value matmul also computes the softmax denominator.
        self.table = np.ones((arch.n_classes + arch.n_embedded, width + 1), dtype)
        self.table_cells = np.arange(len(self.table) * width).reshape(-1, width)
        self.values = alloc_per_position(width + 1)
        self.keys = self.values[..., :width]
        self.inputs = np.zeros(self.values.shape[:-1], np.intp)
        self.attention = alloc_per_position(arch.stride)
        self.d_scores = alloc_per_position(arch.stride)
        self.d_embedded = alloc_per_position(width)

        buffer = alloc_per_target(2 * width + 1)
        self.features = buffer[:, :-1]
        self.sums = buffer[:, width:]
        self.d_sums = alloc_per_target(width + 1)
        self.current = buffer[:, :width]
        self.context = buffer[:, width:-1]
        self.queries = alloc_per_target(width)
        self.hidden = alloc_per_target(arch.hidden)
        self.d_layers = alloc_per_target(arch.hidden + width)
        self.odds = alloc_per_target(arch.n_classes)
        self.floor = np.zeros_like(self.hidden[0])
        # Reciprocal softmax denominators: index 0 for attention, index 1 for the output classes.
        self.norms = _aligned_zeros((2, n_groups, 1, n_columns), dtype)
        group_starts = np.arange(n_groups) * self.odds[0].size
        self.first_cells = np.add.outer(group_starts, np.arange(n_columns)).ravel()

    def gains(
        self,
        weights: Weights,
        mask: np.ndarray,
        inputs: np.ndarray,
        classes: np.ndarray,
    ) -> np.ndarray:
        """Return the ratio of predicted to prior probability for each target's class."""
        self._forward(weights, mask, inputs)
        return (
            np.maximum(self.odds.take(self._cells(classes)), _MIN_ODDS)
            * self.norms[1].ravel()
        )

    def differentiate(
        self,
        weights: Weights,
        mask: np.ndarray,
        inputs: np.ndarray,
        classes: np.ndarray,
        loss_mask: np.ndarray,
        grads: Weights,
    ) -> None:
        """Write the negative log-likelihood gradient of the `loss_mask` targets into `grads`."""
        self._forward(weights, mask, inputs)
        width = self.shape.width
        n_hidden = self.shape.hidden
        d_hidden = self.d_layers[:, :n_hidden]
        d_queries = self.d_layers[:, n_hidden:]

        # The logit gradient is `errors * prior * scale`. Apply `prior` and `scale` to the smaller
        # matmul operands instead of to `errors`.
        errors = self.odds
        indices = self._cells(classes)
        norms = self.norms[1]
        np.subtract.at(
            errors.ravel(), indices, 1 / (norms.ravel() * self.prior.take(classes))
        )
        scale = norms * loss_mask.reshape(norms.shape)
        self.hidden *= scale
        grads.output[:] = (self.hidden @ errors.mT).sum(axis=0) * self.prior
        relu_mask = self.hidden > 0
        d_unscaled = np.matmul(weights.output * self.prior, errors, out=self.hidden)
        d_unscaled *= relu_mask
        np.multiply(d_unscaled, scale, out=d_hidden)

        # The last row multiplies the values' trailing 1, subtracting the softmax gradient's mean.
        d_context = np.matmul(
            weights.from_context.T, d_hidden, out=self.d_sums[:, :width]
        )
        d_context *= self.norms[0]
        self.d_sums[:, width] = -np.einsum("gdn,gdn->gn", d_context, self.context)
        d_scores = np.matmul(
            self.values, self._by_window(self.d_sums), out=self.d_scores
        )
        d_scores *= self.attention
        grads.position_bias[:] = d_scores.sum(axis=(0, 1)).T
        np.matmul(self.keys.mT, d_scores, out=self._by_window(d_queries))

        d_projection = (self.d_layers @ self.features.mT).sum(axis=0)
        grads.from_current[:] = d_projection[:n_hidden, :width]
        grads.from_context[:] = d_projection[:n_hidden, width:]
        grads.query[:] = d_projection[n_hidden:, :width].T

        target_shape = *self.inputs.shape[:2], self.shape.stride, width
        d_embedded = self.d_embedded
        np.matmul(
            self.attention, d_context.mT.copy().reshape(target_shape), out=d_embedded
        )
        d_embedded += d_scores @ (self.current.mT @ weights.query).reshape(target_shape)
        w_current = np.concatenate([weights.from_current, weights.query.T.copy()])
        d_embedded[:, :, self.shape.overlap :] += (
            self.d_layers.mT @ w_current
        ).reshape(target_shape)
        grads.embedding[:] = 0
        indices = self.table_cells.take(self.inputs, axis=0)
        np.add.at(grads.embedding.ravel(), indices.ravel(), d_embedded.ravel())

    def _forward(self, weights: Weights, mask: np.ndarray, inputs: np.ndarray) -> None:
        """Run the forward pass, retrying with clipped logits if `norms` is out of range (rare)."""
        self.inputs, self.table[:, :-1] = (
            inputs.reshape(self.inputs.shape),
            weights.embedding,
        )
        self.table.take(self.inputs, axis=0, out=self.values, mode="clip")
        self._by_window(self.current)[:] = self.keys[:, :, self.shape.overlap :].mT
        with np.errstate(all="ignore"):
            self._activate(weights, mask, clip=False)
        if not _MIN_ODDS < self.norms.min() <= self.norms.max() < 1 / _MIN_ODDS:
            self._activate(weights, mask, clip=True)

    def _activate(self, weights: Weights, mask: np.ndarray, clip: bool) -> None:
        np.matmul(_UNITS_PER_NAT * weights.query.T, self.current, out=self.queries)
        _exponentiate(
            np.matmul(self.keys, self._by_window(self.queries), out=self.attention),
            clip,
        )
        self.attention *= np.exp(weights.position_bias + mask).T.copy()
        np.matmul(self.values.mT, self.attention, out=self._by_window(self.sums))
        self.context *= np.divide(1, self.sums[:, -1:], out=self.norms[0])

        w_hidden = np.concatenate([weights.from_current, weights.from_context], axis=1)
        np.maximum(
            np.matmul(w_hidden, self.features, out=self.hidden),
            self.floor,
            out=self.hidden,
        )
        np.matmul(_UNITS_PER_NAT * weights.output.T, self.hidden, out=self.odds)
        _exponentiate(self.odds, clip)
        np.divide(1, self.prior @ self.odds, out=self.norms[1, :, 0])

    def _by_window(self, columns: np.ndarray) -> np.ndarray:
        """Return a view with one matrix per window and one column per target."""
        return columns.reshape(*columns.shape[:2], -1, self.shape.stride).swapaxes(1, 2)

    def _cells(self, classes: np.ndarray) -> np.ndarray:
        """Return the flat index into `odds` of each target's class."""
        return classes * self.odds.shape[2] + self.first_cells


def _exponentiate(logits: np.ndarray, clip: bool) -> None:
    if clip:
        logits.clip(
            -_LOGIT_LIMIT * _UNITS_PER_NAT, _LOGIT_LIMIT * _UNITS_PER_NAT, out=logits
        )
    _POWER(logits, out=logits)


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    buffer = np.zeros(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)
