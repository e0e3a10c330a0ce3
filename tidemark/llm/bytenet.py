"""A small byte-level convolutional text classifier, trained in NumPy.

Convolution filters of several widths are applied to a window of bytes, followed by global max pooling and a linear
layer that outputs one logit per class. The input is one-hot, so each convolution reduces to a sum of table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

PAD_TOKEN = 256
REPEAT_TOKEN = 257
VOCAB_SIZE = 258
# Sized so that a batch's activations fit in a CPU core's cache.
POSITIONS_PER_BATCH = 4096


@dataclass(frozen=True)
class ByteNetConfig:
    """Network architecture and training hyperparameters.

    Windows of ``window`` bytes start every ``stride`` bytes. A training example consists of ``windows_per_example``
    random windows from one text, whose logits are averaged. ``cropped_share`` is the fraction of examples that are
    randomly cropped so the network also learns to classify short texts.

    Narrow filters cannot detect repetition. If ``echo_reach`` is set, the last byte of a 4-gram is replaced with
    ``REPEAT_TOKEN`` when the same 4-gram occurs at most ``echo_reach`` bytes earlier in the window.
    """

    window: int
    stride: int
    widths: tuple[int, ...]
    filters_per_width: int
    windows_per_example: int
    examples_per_step: int
    steps: int
    echo_reach: int = 0
    cropped_share: float = 0.3
    learning_rate: float = 0.02
    seed: int = 0


class TextBatch:
    """A batch of texts stored in a contiguous byte buffer. Null texts are treated as empty."""

    def __init__(self, texts: Sequence[bytes | None]) -> None:
        self.lengths = np.array([len(text or b"") for text in texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(filter(None, texts)) + b"\0", np.uint8)

    def windows(
        self, starts: np.ndarray, lengths: np.ndarray, config: ByteNetConfig
    ) -> np.ndarray:
        """Return tokens with shape (positions, windows), padded beyond each window's length."""
        positions = np.arange(config.window)[:, None]
        tokens = self._bytes.take(starts + positions, mode="clip").astype(np.uint32)
        if config.echo_reach:
            ngrams = (
                tokens[:-3] << 24 | tokens[1:-2] << 16 | tokens[2:-1] << 8 | tokens[3:]
            )
            is_repeat = np.zeros(ngrams.shape, bool)
            for lag in range(1, config.echo_reach + 1):
                is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
            tokens[3:][is_repeat] = REPEAT_TOKEN
        return np.where(positions < lengths, tokens, np.intp(PAD_TOKEN))


class ByteNet:
    """A byte-level CNN and its weights. An untrained network predicts a uniform class distribution."""

    def __init__(self, config: ByteNetConfig, classes: int) -> None:
        rng = np.random.default_rng(config.seed)
        self.design = config
        self.filters = [
            rng.normal(
                0, 0.3 / width**0.5, (width, VOCAB_SIZE, config.filters_per_width)
            ).astype(np.float32)
            for width in config.widths
        ]
        self.head = np.zeros(
            (len(config.widths) * config.filters_per_width, classes), np.float32
        )
        self.bias = np.zeros(classes, np.float32)

    def window_logits(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits of sliding windows covering every byte of every text, and the window count per text.

        The last window is aligned to the end of its text. An empty text gets a single window of padding.
        """
        window = self.design.window
        stride = self.design.stride
        max_offsets = (texts.lengths - window).clip(min=0)
        window_counts = -(-max_offsets // stride) + 1
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        window_idx = (
            np.arange(len(text_idx))
            - (np.cumsum(window_counts) - window_counts)[text_idx]
        )
        starts = texts.starts[text_idx] + np.minimum(
            window_idx * stride, max_offsets[text_idx]
        )
        lengths = texts.lengths[text_idx]

        logits = np.empty((len(text_idx), len(self.bias)), np.float32)
        batch_size = max(1, POSITIONS_PER_BATCH // window)
        for batch_start in range(0, len(text_idx), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            feature_maps = self._responses(
                texts.windows(starts[batch], lengths[batch], self.design)
            )
            features = np.hstack(
                [feature_map.max(axis=0) for feature_map in feature_maps]
            ).clip(min=0)
            logits[batch] = np.einsum("wf,fc->wc", features, self.head) + self.bias
        return logits, window_counts

    def fit(
        self, texts: TextBatch, classes: np.ndarray, class_frequencies: np.ndarray
    ) -> None:
        """Train with Adam on class-balanced batches, then add the log priors from ``class_frequencies`` to the bias."""
        config = self.design
        rng = np.random.default_rng(self.design.seed)
        sample_weights = 1 / np.bincount(classes)[classes]
        batches = rng.choice(
            len(classes),
            (config.steps, config.examples_per_step),
            p=sample_weights / sample_weights.sum(),
        )
        weights = [*self.filters, self.head, self.bias]
        moments = [np.zeros((2, *weight.shape), np.float32) for weight in weights]
        for step, example_idx in enumerate(batches, start=1):
            gradients = self.gradients(
                self._random_windows(texts, example_idx, rng), classes[example_idx]
            )
            learning_rate = config.learning_rate * min(
                1, 2 - 2 * (step - 1) / config.steps
            )
            learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for weight, (first_moment, second_moment), gradient in zip(
                weights, moments, gradients, strict=True
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
        self.bias += np.log(class_frequencies / class_frequencies.sum())

    def gradients(self, tokens: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss with respect to the filters, head and bias."""
        windows_per_example = self.design.windows_per_example
        num_filters = self.design.filters_per_width
        feature_maps = list(self._responses(tokens))
        features = np.hstack(
            [feature_map.max(axis=0) for feature_map in feature_maps]
        ).clip(min=0)
        pooled = features.reshape(len(classes), windows_per_example, -1).mean(axis=1)
        logit_grads = softmax(pooled @ self.head + self.bias)
        logit_grads[np.arange(len(classes)), classes] -= 1
        logit_grads /= len(classes)

        feature_grads = (
            np.repeat(logit_grads @ self.head.T, windows_per_example, axis=0)
            * (features > 0)
            / windows_per_example
        )
        window_idx = np.arange(tokens.shape[1])[:, None]
        filter_grads = []
        for kernel, feature_map, grad in zip(
            self.filters,
            feature_maps,
            np.hsplit(feature_grads, len(feature_maps)),
            strict=True,
        ):
            taps = np.arange(len(kernel))[:, None, None]
            flat_idx = (
                taps * VOCAB_SIZE
                + tokens[feature_map.argmax(axis=0) + taps, window_idx]
            ) * num_filters + np.arange(num_filters)
            kernel_grad = np.bincount(
                flat_idx.ravel(),
                np.broadcast_to(grad, flat_idx.shape).ravel(),
                kernel.size,
            )
            filter_grads.append(kernel_grad.reshape(kernel.shape).astype(np.float32))
        return [*filter_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def _responses(self, tokens: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one feature map per filter width, with shape (positions, windows, filters)."""
        for kernel in self.filters:
            output_length = len(tokens) - len(kernel) + 1
            feature_map = kernel[0].take(tokens[:output_length], axis=0)
            for tap in range(1, len(kernel)):
                feature_map += kernel[tap].take(
                    tokens[tap : tap + output_length], axis=0
                )
            yield feature_map

    def _random_windows(
        self, texts: TextBatch, example_idx: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        config = self.design
        is_cropped = rng.random(len(example_idx)) < config.cropped_share
        max_lengths = np.where(
            is_cropped,
            rng.integers(config.window // 8, config.window, len(example_idx)),
            config.window,
        )
        lengths = np.minimum(texts.lengths[example_idx], max_lengths).repeat(
            config.windows_per_example
        )
        text_idx = example_idx.repeat(config.windows_per_example)
        starts = texts.starts[text_idx] + rng.integers(
            0, texts.lengths[text_idx] - lengths + 1
        )
        return texts.windows(starts, lengths, config)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def mean_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Average ``values`` per text, where ``counts`` gives the number of consecutive rows for each text."""
    return (
        np.add.reduceat(values.astype(np.float64), np.cumsum(counts) - counts)
        / counts[:, None]
    )
