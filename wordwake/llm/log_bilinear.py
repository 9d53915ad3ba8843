"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation (Mnih and Teh, 2012)."""

from collections.abc import Iterable

import numpy as np

from wordwake.llm.blocks import sizes_to_bounds
from wordwake.llm.solvers import sigmoid

# Each group of this many tokens shares its noise samples, so they can be scored with one matrix multiplication.
_GROUP_SIZE = 32
_NUM_NOISE_SAMPLES = 8
_NOISE_POOL_SIZE = 2**18

# The batch size starts small so that a small corpus still gets many updates, and grows by one group per step.
_FIRST_BATCH, _LARGEST_BATCH = 256, 8192
_LEARNING_RATE = 0.15
_SCORING_BATCH_SIZE = 2048


class LogBilinear:
    """Predicts a vector as a linear projection of the context embeddings and scores symbols by dot product with it.

    Symbols are binned into classes by frequency. A symbol's probability factors as P(class) * P(symbol | class),
    so exact normalization takes two small softmaxes. The logits of both are offset by the log of `masses`,
    which makes the untrained model equal to the unigram model.

    All parameters are rows of the `weights` matrix. A prediction's last coordinate is fixed at 1 for the bias term.
    """

    def __init__(
        self, masses: np.ndarray, context: int, dimensions: int, classes: int = 64
    ):
        self.context = context
        self._unigram = masses / masses.sum()
        symbols_by_mass = np.argsort(-masses, kind="stable")
        cumulative_sqrt_mass = np.cumsum(np.sqrt(masses[symbols_by_mass]))
        bins = np.unique(
            np.ceil(cumulative_sqrt_mass / cumulative_sqrt_mass[-1] * classes),
            return_inverse=True,
        )[1]
        self._classes = bins[np.argsort(symbols_by_mass)]
        self._members = np.split(
            symbols_by_mass, sizes_to_bounds(np.bincount(bins))[1:-1]
        )

        self._sections = np.cumsum([len(masses), context * dimensions, len(masses)])
        self.weights = np.zeros(
            (self._sections[-1] + len(self._members), dimensions), np.float32
        )
        input_embeddings, projection, _, _ = np.split(self.weights, self._sections)
        input_embeddings[:] = np.random.default_rng(0).normal(
            0, 0.2, input_embeddings.shape
        )
        projection[:] = np.vstack(
            [np.eye(dimensions) / distance for distance in range(1, context + 1)]
        )

    def trained(
        self, chunks: Iterable[tuple[np.ndarray, np.ndarray]], seed: list[int]
    ) -> tuple[np.ndarray, int]:
        """Run one AdaGrad epoch over (contexts, symbols) chunks and return the new weights and the token count."""
        rng = np.random.default_rng(seed)
        noise_pool = rng.choice(len(self._unigram), _NOISE_POOL_SIZE, p=self._unigram)
        # Cast to the canonical dtype: an unpickled array has its own dtype object, which makes np.add.at much slower.
        weights = self.weights.astype(np.float32)
        squared_grad_sum = np.ones_like(weights)
        batch_size = _FIRST_BATCH
        num_tokens = 0
        for contexts, symbols in chunks:
            remaining = rng.permutation(len(symbols))
            while len(remaining):
                num_groups = -(-min(batch_size, len(remaining)) // _GROUP_SIZE)
                batch = np.resize(remaining[:batch_size], num_groups * _GROUP_SIZE)
                remaining = remaining[batch_size:]
                noise = rng.choice(noise_pool, (num_groups, _NUM_NOISE_SAMPLES))
                gradient = self.gradient(
                    weights, contexts.take(batch, axis=0), symbols[batch], noise
                )
                squared_grad_sum += gradient**2
                weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
                batch_size = min(batch_size + _GROUP_SIZE, _LARGEST_BATCH)
            num_tokens += len(symbols)
        return weights, num_tokens

    def gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        symbols: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """Compute the NCE loss gradient, contrasting each symbol and its class with its group's unigram noise row."""
        input_embeddings, projection, output_embeddings, class_embeddings = np.split(
            weights, self._sections
        )
        context_vectors = input_embeddings.take(contexts, axis=0).reshape(
            len(symbols), -1
        )
        predicted = self._with_bias(context_vectors @ projection)
        grouped = predicted.reshape(len(noise), -1, weights.shape[1])
        log_num_noise = float(np.log(noise.shape[1]))

        predicted_grad = np.zeros_like(predicted)
        output_grads = []
        objectives = [
            (output_embeddings, symbols, noise),
            (class_embeddings, self._classes[symbols], self._classes[noise]),
        ]
        for embeddings, pos_ids, neg_ids in objectives:
            pos_vectors = embeddings.take(pos_ids, axis=0)
            neg_vectors = embeddings.take(neg_ids, axis=0)
            pos_error = (
                sigmoid(np.einsum("nd,nd->n", predicted, pos_vectors) - log_num_noise)[
                    :, None
                ]
                - 1
            )
            neg_error = sigmoid(grouped @ neg_vectors.mT - log_num_noise)
            predicted_grad += pos_error * pos_vectors + (
                neg_error @ neg_vectors
            ).reshape(predicted_grad.shape)
            output_grads.append(
                _scatter_add_rows(pos_ids, pos_error * predicted, embeddings)
                + _scatter_add_rows(neg_ids, neg_error.mT @ grouped, embeddings)
            )
        predicted_grad[:, -1] = 0
        return np.vstack(
            [
                _scatter_add_rows(
                    contexts, predicted_grad @ projection.T, input_embeddings
                ),
                context_vectors.T @ predicted_grad,
                *output_grads,
            ]
        )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each symbol's normalized probability given its context."""
        input_embeddings, projection, output_embeddings, class_embeddings = np.split(
            self.weights, self._sections
        )
        class_masses = np.bincount(self._classes, self._unigram)
        class_ids = self._classes.astype(np.int16)[symbols]
        log_probs = np.empty(len(symbols))
        rows_by_class = np.split(
            np.argsort(class_ids, kind="stable"), np.cumsum(np.bincount(class_ids))[:-1]
        )
        for class_id, (members, rows) in enumerate(zip(self._members, rows_by_class)):
            members = np.sort(members)
            for batch in np.array_split(rows, 1 + len(rows) // _SCORING_BATCH_SIZE):
                predicted = self._with_bias(
                    input_embeddings.take(contexts[batch], axis=0).reshape(
                        -1, len(projection)
                    )
                    @ projection
                )
                member_indices = np.searchsorted(members, symbols[batch])
                log_probs[batch] = _log_softmax(
                    predicted, class_embeddings, class_masses, class_id
                )
                log_probs[batch] += _log_softmax(
                    predicted,
                    output_embeddings[members],
                    self._unigram[members],
                    member_indices,
                )
        return log_probs

    @staticmethod
    def _with_bias(predicted: np.ndarray) -> np.ndarray:
        predicted[:, -1] = 1
        return predicted


def _log_softmax(
    predicted: np.ndarray,
    embeddings: np.ndarray,
    masses: np.ndarray,
    targets: np.ndarray | int,
) -> np.ndarray:
    logits = embeddings @ predicted.T
    logits += np.log(masses, dtype=logits.dtype)[:, None]
    logits -= logits.max(axis=0)
    return logits[targets, np.arange(len(predicted))] - np.log(
        np.exp(logits).sum(axis=0)
    )


def _scatter_add_rows(
    indices: np.ndarray, rows: np.ndarray, template: np.ndarray
) -> np.ndarray:
    """Sum `rows` by index into a new matrix with the shape and dtype of `template`."""
    sums = np.zeros(template.size, template.dtype)
    np.add.at(
        sums,
        (
            indices.reshape(-1, 1) * template.shape[1] + np.arange(template.shape[1])
        ).ravel(),
        rows.ravel(),
    )
    return sums.reshape(template.shape)
