"""A convolutional text classifier (Kim 2014) in numpy: hashed word embeddings, filters of several widths, max pooling.

With max pooling, each filter gets a gradient from one position per text. On long texts it tends to overfit to rare
words instead of finding the few informative ones. Embeddings therefore have two channels, as in Kim's multichannel
model: a trainable one, and a fixed one that measures how well the word explains positive labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from offerlens.llm.tasks import sizes_to_bounds, slice_by_size, iter_slabs
from offerlens.llm.word_hashing import BUCKET_BITS, N_VIEWS, hash_words_to_buckets

FILTER_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_FIXED_SIZE, _TRAINED_SIZE = N_VIEWS - 1, 5
_EMBEDDING_SIZE = _FIXED_SIZE + _TRAINED_SIZE
# Number of hash buckets that share one row of the trainable embedding table.
_BUCKETS_PER_ROW = 8
# Zero padding between concatenated texts, so that no filter window spans two texts.
_PADDING = max(FILTER_WIDTHS) - 1
_POSITIONS_PER_BLOCK = 1 << 13

_STEPS, _TEXTS_PER_CLASS = 400, 12
_LEARNING_RATE = 0.02
_EMBEDDING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
# Smoothing pseudo-count of negative texts added to each bucket, to down-weight rare words.
_PRIOR_TEXTS = 6
# Noisy-OR leak: the rate at which texts are positive regardless of their words, e.g. due to label noise.
_LEAK = 0.02
_EM_ITERATIONS = 25


@dataclass(frozen=True)
class TextCnn:
    """Weights of a trained classifier. ``filters`` has one column per filter, zero-padded beyond the filter's width.

    ``left_out`` maps each training text's hash to its leave-one-out score, which excludes the text's own evidence.
    """

    evidence: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    left_out: dict[int, float] = field(default_factory=dict)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each full text, assuming balanced classes."""
        buckets, bounds = hash_words_to_buckets(texts)
        return self._scores(buckets, self.evidence.take(buckets), bounds)

    def scores_as_unseen(self, texts: pa.Array, scores: np.ndarray) -> np.ndarray:
        """Return ``scores`` with the optimistic scores of training texts replaced by their ``left_out`` scores."""
        return np.fromiter(
            map(self.left_out.get, _hash_texts(texts), scores), np.float64
        )

    def _scores(
        self, buckets: np.ndarray, rates: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        windows, starts = self._windows(buckets, _fixed_embeddings(rates), bounds)
        pooled = np.full((len(bounds) - 1, len(self.output)), -np.inf, np.float32)
        for first_pos in range(0, len(windows), _POSITIONS_PER_BLOCK):
            responses = self._convolve(
                windows[first_pos : first_pos + _POSITIONS_PER_BLOCK]
            )
            last_pos = first_pos + responses.shape[1] - 1
            rows = slice(
                np.searchsorted(starts, first_pos, "right") - 1,
                np.searchsorted(starts, last_pos, "right"),
            )
            block_max = np.maximum.reduceat(
                responses, np.maximum(starts[rows] - first_pos, 0), axis=1
            )
            pooled[rows] = np.maximum(pooled[rows], block_max.T)
        return self._classify(pooled)[1]

    def _windows(
        self, buckets: np.ndarray, fixed: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of embeddings, sized for the widest filter, and the start offset of each text."""
        trained = sum(
            self.embeddings.take(view // _BUCKETS_PER_ROW, axis=0) for view in buckets
        )
        embedded = np.zeros(
            (bounds[-1] + _PADDING * len(bounds), _EMBEDDING_SIZE), np.float32
        )
        embedded[_padded_positions(bounds)] = np.hstack([fixed.T, trained])
        windows = sliding_window_view(embedded.ravel(), len(self.filters))[
            ::_EMBEDDING_SIZE
        ]
        return windows, bounds + _PADDING * np.arange(len(bounds))

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        return self.filters.T @ np.ascontiguousarray(windows).T

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        return (
            features,
            (1 + np.tanh((features @ self.output + self.output_bias) / 2)) / 2,
        )

    def _learn(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Take a gradient step on the embeddings and return the log-loss gradients for the other weights."""
        buckets, rates, bounds = _concat_examples(examples)
        windows, starts = self._windows(buckets, _fixed_embeddings(rates), bounds)
        responses = self._convolve(windows)
        max_pos = np.array(
            [
                start + responses[:, start:stop].argmax(axis=1)
                for start, stop in zip(starts, starts[1:])
            ]
        )
        features, scores = self._classify(responses[np.arange(len(responses)), max_pos])

        logit_grad = (scores - labels) / len(labels)
        feature_grad = logit_grad[:, None] * self.output * (features > 0)
        window_grad = (feature_grad[:, :, None] * self.filters.T).reshape(
            *max_pos.shape, _PADDING + 1, _EMBEDDING_SIZE
        )
        pos_to_word = np.full(len(windows) + _PADDING, -1)
        pos_to_word[_padded_positions(bounds)] = np.arange(bounds[-1])
        word_idx = pos_to_word[max_pos[:, :, None] + np.arange(_PADDING + 1)]
        for view in buckets[:, word_idx[word_idx >= 0]] // _BUCKETS_PER_ROW:
            np.subtract.at(
                self.embeddings,
                view,
                _EMBEDDING_RATE * window_grad[word_idx >= 0][:, _FIXED_SIZE:],
            )
        filter_grad = (
            np.einsum("tfw,tf->wf", windows[max_pos], feature_grad)
            * _filter_width_mask()
        )
        return [
            filter_grad,
            feature_grad.sum(axis=0),
            logit_grad @ features,
            logit_grad.sum(keepdims=True),
        ]


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> TextCnn:
    """Fit a classifier with Adam on class-balanced mini-batches.

    If the boolean ``labels`` do not contain both classes, return an untrained model whose scores are all near 0.
    """
    rng = np.random.default_rng(seed)
    n_filters = _filter_width_mask().shape[1]
    model = TextCnn(
        evidence=np.zeros(2**BUCKET_BITS, np.float32),
        embeddings=np.zeros(
            (2**BUCKET_BITS // _BUCKETS_PER_ROW, _TRAINED_SIZE), np.float32
        ),
        filters=(
            rng.normal(0.1, 0.2, _filter_width_mask().shape) * _filter_width_mask()
        ).astype(np.float32),
        filter_bias=np.zeros(n_filters, np.float32),
        output=np.full(n_filters, 0.1),
        output_bias=np.array([-4.0]),
    )
    if labels.all() or not labels.any():
        return model

    examples = _build_examples(texts, labels, model.evidence)
    weights = [model.filters, model.filter_bias, model.output, model.output_bias]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    rows_by_class = [np.flatnonzero(labels), np.flatnonzero(~labels)]
    for step in range(1, _STEPS + 1):
        batch_rows = np.concatenate(
            [rng.choice(rows, _TEXTS_PER_CLASS) for rows in rows_by_class]
        )
        gradients = model._learn(
            [examples[row] for row in batch_rows], labels[batch_rows]
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / _STEPS))
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            weight -= learning_rate * (update + _WEIGHT_DECAY * weight)
        # Keep output weights non-negative, so that adding benign text cannot cancel out a positive match.
        np.maximum(model.output, 0, out=model.output)
    for span in slice_by_size(
        [buckets.shape[1] for buckets, _ in examples], _POSITIONS_PER_BLOCK
    ):
        model.left_out.update(
            zip(
                _hash_texts(texts[span]),
                model._scores(*_concat_examples(examples[span])).tolist(),
            )
        )
    return model


def _hash_texts(texts: pa.Array) -> Iterator[int]:
    return map(xxh3_64_intdigest, texts.cast(pa.large_binary()).to_pylist())


def _concat_examples(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate examples from ``_build_examples`` and return their buckets, rates and text offsets."""
    buckets, rates = (np.hstack(arrays) for arrays in zip(*examples))
    return (
        buckets,
        rates.astype(np.float32),
        sizes_to_bounds([text_buckets.shape[1] for text_buckets, _ in examples]),
    )


def _build_examples(
    texts: pa.Array, labels: np.ndarray, evidence: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's word buckets and their ``_fit_evidence`` rates, as views into a few large arrays."""
    hashed, rates = [], []
    for slab in iter_slabs(pa.table({"text": texts}).to_batches()):
        buckets, bounds = hash_words_to_buckets(slab["text"])
        hashed += np.split(buckets, bounds[1:-1], axis=1)
        rates += np.split(np.empty(buckets.shape, np.float16), bounds[1:-1], axis=1)
    for view in range(N_VIEWS):
        for text_rates, fitted in zip(
            rates,
            _fit_evidence([h[view] for h in hashed], labels, evidence),
            strict=True,
        ):
            text_rates[view] = fitted
    return list(zip(hashed, rates))


def _fit_evidence(
    hashed_texts: list[np.ndarray], labels: np.ndarray, evidence: np.ndarray
) -> Iterator[np.ndarray]:
    """Fit a noisy-OR model by expectation maximization, where each bucket makes a text positive at its own rate.

    Updates ``evidence`` in place with the fitted rates. Yields the leave-one-out rates of each text's words, so that
    the filters are trained on evidence as weak as they will get from unseen texts.
    """
    doc_freq = np.full(len(evidence), _PRIOR_TEXTS, np.float32)
    for buckets in hashed_texts:
        doc_freq[buckets] += 1
    positives = {
        row: np.unique(hashed_texts[row]) for row in np.flatnonzero(labels).tolist()
    }
    sizes = np.array(list(map(len, positives.values())))
    bucket_idx = np.concatenate(list(positives.values()))
    text_idx = np.repeat(np.arange(len(sizes)), sizes)
    responsibilities = (1 / sizes[text_idx]).astype(np.float32)
    expected_counts = np.zeros_like(evidence)
    np.add.at(expected_counts, bucket_idx, responsibilities)
    for _ in range(_EM_ITERATIONS):
        # Clamp vanishing rates to avoid subnormal floats, which are slow.
        rate = np.maximum(expected_counts[bucket_idx] / doc_freq[bucket_idx], 1e-20)
        responsibilities = (
            rate
            / -np.expm1(np.bincount(text_idx, np.log1p(-rate)) - _LEAK).astype(
                np.float32
            )[text_idx]
        )
        expected_counts[:] = 0
        np.add.at(expected_counts, bucket_idx, responsibilities)
    np.maximum(evidence, expected_counts / doc_freq, out=evidence)

    responsibilities_by_row = dict(
        zip(positives, np.split(responsibilities, sizes.cumsum()))
    )
    for row, buckets in enumerate(hashed_texts):
        contribution = (
            responsibilities_by_row[row][np.searchsorted(positives[row], buckets)]
            if row in positives
            else 0
        )
        yield np.maximum(expected_counts[buckets] - contribution, 0) / (
            doc_freq[buckets] - 1
        )


def _fixed_embeddings(rates: np.ndarray) -> np.ndarray:
    """Build the fixed embeddings from the rates of all views, using the lower rate of the two whole-word hashes."""
    return 2 * np.sqrt(np.vstack([np.minimum(rates[0], rates[1]), rates[2:]]))


def _padded_positions(bounds: np.ndarray) -> np.ndarray:
    """Return the position of each word after padding is inserted before every text."""
    return np.arange(bounds[-1]) + _PADDING * np.repeat(
        np.arange(1, len(bounds)), np.diff(bounds)
    )


def _filter_width_mask() -> np.ndarray:
    """Return a mask of the ``filters`` entries that fall within each filter's width."""
    widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return (
        np.arange(max(FILTER_WIDTHS) * _EMBEDDING_SIZE)[:, None]
        < widths * _EMBEDDING_SIZE
    )
