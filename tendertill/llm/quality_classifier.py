"""Score the quality of documents with a byte-level convolutional network trained on labels."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertill.llm.byte_network import ByteNetwork
from tendertill.llm.characters import iter_text_batches
from tendertill.llm.corpus import labelled_sample, sanitized_text
from tendertill.runtime import create_local_dataframe, materialize

MAX_EXAMPLES = 4000
MAX_EXAMPLE_BYTES = 32 * 2**20
TRAINING_STEPS = 500

_HALF_BATCH = 8
_SYNTHETIC_NEGATIVES_PER_BATCH = 2
_REPEAT_BYTES = 16
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 0.02


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on ``labels`` (``doc_id``, ``label`` 0 or 1), with text as the only input.

    Training uses a deterministic sample of whole documents, limited to ``max_examples`` documents
    and ``max_bytes`` of text in total. If either class is missing, the model predicts the smoothed
    prior of label 1 for every text.
    """
    sample = materialize(labelled_sample(docs, labels, max_examples))
    sample_key = F.xxhash64("doc_id").alias("draw")
    selected_keys, remaining_bytes = [], max_bytes
    for key, size in sorted(
        sample.select(sample_key, F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            selected_keys.append((key,))
            remaining_bytes -= size
    keys_df = F.broadcast(
        create_local_dataframe(docs.sparkSession, selected_keys, "draw bigint")
    )
    examples = sample.select(sample_key, F.col("text").cast("binary"), "label").join(
        keys_df, "draw"
    )
    rows = sorted(examples.collect())
    texts = [bytes(row.text) for row in rows]
    targets = np.array([row.label for row in rows])
    return fit_network(texts, targets, steps, seed)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability of label 1 given the full text. Null is treated as empty."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            network.probabilities(batch.to_pylist())
            for batch in iter_text_batches(texts)
        ]
        return pa.array(np.concatenate(scores))

    return docs.withColumn("score", score_texts(sanitized_text().cast("binary")))


def fit_network(
    texts: Sequence[bytes], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with AdamW on class-balanced batches, then correct the bias for the class prior."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    neg_indices = np.flatnonzero(labels == 0)
    pos_indices = np.flatnonzero(labels == 1)
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )

    for step in range(1, steps + 1) if len(neg_indices) and len(pos_indices) else ():
        negatives, positives = (
            [texts[i] for i in rng.choice(indices, _HALF_BATCH)]
            for indices in (neg_indices, pos_indices)
        )
        negatives[:_SYNTHETIC_NEGATIVES_PER_BATCH] = (
            _make_repetitive_example(text, rng)
            for text in positives[:_SYNTHETIC_NEGATIVES_PER_BATCH]
        )
        grads = network.gradient(negatives + positives, np.repeat([0, 1], _HALF_BATCH))
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network._replace(
        bias=network.bias + np.log((len(pos_indices) + 1) / (len(neg_indices) + 1))
    )


def _make_repetitive_example(text: bytes, rng: np.random.Generator) -> bytes:
    """Build a synthetic negative by repeating a few words sampled from a positive example.

    Repetitions of different words share no byte patterns, so with only a few labelled examples the
    filters would overfit to those specific words.
    """
    words = text.split() or [b""]
    sampled_words = (
        words[i] for i in rng.integers(len(words), size=rng.integers(1, 6))
    )
    return b"".join(
        (word[:_REPEAT_BYTES] + b" ") * rng.integers(10, 80) for word in sampled_words
    )
