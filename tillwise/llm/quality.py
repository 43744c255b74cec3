"""Document quality classifier using multiple-instance learning with gated attention (Ilse et al., 2018).

Labels apply to whole documents, although only a few passages may determine them. The model encodes each passage, pools
a document's passages with gated attention, and scores the weighted mean. All three stages are trained jointly.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from tillwise.defaults import SEED
from tillwise.functions.arrays import sizes_to_offsets, to_vector
from tillwise.llm.passages import PASSAGE_WORDS, Bags
from tillwise.llm.sampling import bounded_sample
from tillwise.llm.texts import compute_text_columns, sanitize_text
from tillwise.runtime import checkpoint

_ENCODED_UNITS = 24
_ATTENTION_UNITS = 12
_BATCH_DOCUMENTS = 128
_LEARNING_RATE = 0.01
_WEIGHT_PENALTY = 2e-3
# Lower bound on the scale, so that standardization does not amplify features with near-zero variance in the sample.
_MIN_SCALE = 0.1


class Network(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, num_features: int, positive_rate: float, rng: np.random.Generator
    ) -> "Network":
        """Initialize a network that predicts ``positive_rate`` for every document."""

        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        return cls(
            encoder=init_weights(num_features, _ENCODED_UNITS),
            encoder_bias=np.zeros(_ENCODED_UNITS, np.float32),
            content=init_weights(_ENCODED_UNITS, _ATTENTION_UNITS),
            gate=init_weights(_ENCODED_UNITS, _ATTENTION_UNITS),
            attention=init_weights(_ATTENTION_UNITS),
            output=np.zeros(_ENCODED_UNITS, np.float32),
            output_bias=np.log([positive_rate / (1 - positive_rate)], dtype=np.float32),
        )

    def forward(self, bags: Bags) -> "Activations":
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        attention_logits = (content * gate) @ self.attention
        weights = np.exp(
            attention_logits
            - bags.spread(np.maximum.reduceat(attention_logits, bags.firsts))
        )
        weights /= bags.spread(bags.total(weights))
        pooled = bags.total(weights[:, None] * encoded)
        return Activations(
            encoded,
            content,
            gate,
            weights,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(self, bags: Bags, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss over the documents."""
        encoded, content, gate, weights, pooled, scores = self.forward(bags)
        grad_logits = (scores - labels) / len(labels)
        grad_passage_logits = bags.spread(grad_logits) * weights
        grad_attention_logits = grad_passage_logits * (
            encoded @ self.output - bags.spread(pooled @ self.output)
        )
        grad_gated = np.outer(grad_attention_logits, self.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(grad_passage_logits, self.output)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return Network(
            encoder=bags.features.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=grad_attention_logits @ (content * gate),
            output=grad_logits @ pooled,
            output_bias=grad_logits.sum(keepdims=True),
        )


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: (
        np.ndarray
    )  # Per-passage attention weights, which sum to 1 within each document
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    passage_words: int
    center: np.ndarray
    scale: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        passage_words: int = PASSAGE_WORDS,
        steps: int = 400,
        max_sample_rows: int = 8000,
        max_sample_bytes: int = 32 << 20,
        seed: int = SEED,
    ) -> "QualityModel":
        """Train on at most ``max_sample_rows`` whole labelled documents, totalling at most ``max_sample_bytes``.

        Labels other than 0 and 1, and those with a null key or no matching document, are ignored. Multiple labels for a
        key are averaged, and duplicate texts with the same label count once. With no labels, every score is 0.5.
        """
        examples_df = _examples(
            docs_df, labels, key, text, label, max_sample_rows, seed
        )
        sample = bounded_sample(
            examples_df,
            max_sample_rows,
            octet_length("text"),
            max_sample_bytes,
            seed=seed,
        )
        targets = to_vector(sample["label"]).astype(np.float32)
        rng = np.random.default_rng(seed)
        bags = Bags.of(
            sample["text"].combine_chunks() if len(sample) else pa.array([""]),
            passage_words,
        )
        center = bags.features.mean(axis=0)
        scale = np.maximum(bags.features.std(axis=0), _MIN_SCALE)
        network = Network.initial(
            len(center), (targets.sum() + 1) / (len(targets) + 2), rng
        )
        model = cls(passage_words, center, scale, network)
        if len(sample):
            _train(network, model._scaled(bags), targets, steps, rng)
        return model

    def score(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Add the ``score`` (probability of label 1) and ``attention`` (weight of each passage, in order) columns.

        A null or empty text is treated as one empty passage. Every row is scored independently, including duplicates.
        """

        def score_batch(texts: pa.Array) -> dict:
            bags = self._scaled(Bags.of(texts, self.passage_words))
            activations = self.network.forward(
                Bags(bags.features.astype(float), bags.sizes)
            )
            return {
                "score": activations.scores,
                "attention": pa.ListArray.from_arrays(
                    sizes_to_offsets(bags.sizes), activations.weights
                ),
            }

        return docs_df.withColumns(
            compute_text_columns(
                score_batch, "score double, attention array<double>", text
            )
        )

    def _scaled(self, bags: Bags) -> Bags:
        return Bags((bags.features - self.center) / self.scale, bags.sizes)


def _examples(
    docs_df: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    limit: int,
    seed: int,
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``limit`` keys. Keys are sampled first to avoid shuffling the text."""
    docs_df = docs_df.select(col(key).alias("key"), sanitize_text(text).alias("text"))
    valid_labels_df = labels.select(
        col(key).alias("key"), col(label).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    matched_df = (
        valid_labels_df.groupBy("key")
        .agg(avg("label").alias("label"))
        .join(docs_df.select("key").distinct(), "key")
    )
    sampled_df = checkpoint(
        matched_df.orderBy(xxhash64(lit(seed), "key"), "key").limit(limit)
    )
    return docs_df.join(broadcast(sampled_df), "key").drop("key")


def _train(
    network: Network,
    bags: Bags,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the network in place with Adam on random mini-batches, decaying the learning rate linearly to 0."""
    moments = [np.zeros((2, *param.shape), np.float32) for param in network]
    for step in range(1, steps + 1):
        batch = rng.choice(
            len(labels), min(_BATCH_DOCUMENTS, len(labels)), replace=False
        )
        learning_rate = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            network, network.gradient(bags.take(batch), labels[batch]), moments
        ):
            if param is not network.output_bias:
                grad += _WEIGHT_PENALTY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
