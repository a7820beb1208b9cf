"""A log-bilinear model for next-symbol prediction, trained with noise-contrastive estimation (NCE).

The predicted vector is the sum of the two previous symbols' embeddings, each multiplied by its position
matrix. A symbol's score is the dot product of that prediction and its target embedding, plus its bias.
See Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language Models" (2012).
"""

from dataclasses import dataclass

import numpy as np

CONTEXT_SIZE = 2

_NOISE_SAMPLES = 16
_NOISE_GROUP_SIZE = 32
_STEP_SIZES = (256, 8192)
_LEARNING_RATE = 0.12


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model. Scores are relative to the unigram distribution ``noise``, its untrained baseline.

    ``state`` stacks the context embeddings, target embeddings and position matrices. The last coordinate
    of a target embedding is its bias. An extra column accumulates each row's squared gradients for Adagrad.
    """

    noise: np.ndarray
    state: np.ndarray

    @classmethod
    def untrained(cls, noise: np.ndarray, dimensions: int) -> "LogBilinear":
        state = np.ones(
            (2 * len(noise) + CONTEXT_SIZE * dimensions, dimensions + 1), np.float32
        )
        model = cls(noise, state)
        contexts, targets, position_weights = model.weights
        contexts[:] = targets[:] = np.random.default_rng(0).normal(
            0, 0.1, contexts.shape
        )
        targets[:, -1] = 0
        position_weights[:] = (
            np.tile(np.eye(dimensions), (CONTEXT_SIZE, 1)) / CONTEXT_SIZE
        )
        position_weights[:, -1] = 0
        return model

    @property
    def weights(self) -> list[np.ndarray]:
        return np.split(self.state[:, :-1], [len(self.noise), 2 * len(self.noise)])

    def train(
        self,
        histories: np.ndarray,
        symbols: np.ndarray,
        n_seen: int,
        rng: np.random.Generator,
    ) -> None:
        """Train for one pass over ``symbols``. Minibatch size grows with ``n_seen``, the symbols processed so far."""
        indices = rng.permutation(len(symbols))
        indices = np.resize(
            indices, len(indices) + -len(indices) % _NOISE_GROUP_SIZE
        ).reshape(-1, _NOISE_GROUP_SIZE)
        noise_samples = rng.choice(
            len(self.noise), (len(indices), _NOISE_SAMPLES), p=self.noise
        )
        offset = 0
        while offset < len(indices):
            n_groups = (
                int(np.clip((n_seen + offset * _NOISE_GROUP_SIZE) // 64, *_STEP_SIZES))
                // _NOISE_GROUP_SIZE
            )
            batch_indices = indices[offset : offset + n_groups].ravel()
            self._step(
                histories[batch_indices],
                symbols[batch_indices],
                noise_samples[offset : offset + n_groups],
            )
            offset += n_groups

    def _step(
        self, histories: np.ndarray, symbols: np.ndarray, noise_samples: np.ndarray
    ) -> None:
        """Take one Adagrad step on the NCE objective, contrasting each symbol with its group's noise samples."""
        _, targets, position_weights = self.weights
        inputs, predictions = self._predict(histories)
        grouped_predictions = predictions.reshape(
            len(noise_samples), _NOISE_GROUP_SIZE, -1
        )
        positives = targets.take(symbols, axis=0)
        negatives = targets.take(noise_samples, axis=0)
        positive_errors = (
            1
            - _probability_real(np.einsum("ij,ij->i", predictions, positives))[:, None]
        )
        negative_errors = -_probability_real(
            grouped_predictions @ negatives.transpose(0, 2, 1)
        )

        prediction_grads = positive_errors * positives + (
            negative_errors @ negatives
        ).reshape(positives.shape)
        prediction_grads[:, -1] = 0
        gradient = np.vstack(
            [
                self._sum_by_symbol(histories, prediction_grads @ position_weights.T),
                self._sum_by_symbol(symbols, positive_errors * predictions)
                + self._sum_by_symbol(
                    noise_samples,
                    negative_errors.transpose(0, 2, 1) @ grouped_predictions,
                ),
                inputs.T @ prediction_grads,
            ],
            dtype=np.float32,
        )
        self.state[:, -1] += (
            np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
        )
        self.state[:, :-1] += gradient * (_LEARNING_RATE / np.sqrt(self.state[:, -1:]))

    def _predict(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        contexts, _, position_weights = self.weights
        inputs = contexts.take(histories, axis=0).reshape(len(histories), -1)
        predictions = inputs @ position_weights
        predictions[:, -1] = 1
        return inputs, predictions

    def _sum_by_symbol(self, symbols: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        coordinates = vectors.reshape(symbols.size, -1).T
        return np.array(
            [
                np.bincount(symbols.ravel(), values, len(self.noise))
                for values in coordinates
            ]
        ).T

    def log_normalisers(self) -> np.ndarray:
        """Compute the exact log partition function (log-sum-exp over all symbols) for every history.

        Scores decompose into one term per context position, so a single matrix product gives all the sums.
        """
        contexts, targets, position_weights = self.weights
        lag2_scores, lag1_scores = (
            contexts @ matrix @ targets.T
            for matrix in np.split(position_weights, CONTEXT_SIZE)
        )
        lag1_scores += targets[:, -1] + np.log(self.noise, dtype=np.float32)
        row_maxima = []
        for scores in (lag2_scores, lag1_scores):
            row_maxima.append(scores.max(axis=1, keepdims=True))
            np.exp(scores - row_maxima[-1], out=scores)
        return np.log(lag2_scores @ lag1_scores.T) + row_maxima[0] + row_maxima[1].T

    def log_lifts(
        self, histories: np.ndarray, symbols: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of the ratio of each symbol's model probability to its unigram probability."""
        targets = self.weights[1]
        scores = np.empty(len(symbols), np.float32)
        for start in range(0, len(symbols), _STEP_SIZES[1]):
            batch = slice(start, start + _STEP_SIZES[1])
            scores[batch] = np.einsum(
                "ij,ij->i",
                self._predict(histories[batch])[1],
                targets.take(symbols[batch], axis=0),
            )
        return scores - log_normalisers[histories[:, 0], histories[:, 1]]


def _probability_real(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((scores - np.float32(np.log(_NOISE_SAMPLES))) / 2)
