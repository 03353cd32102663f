"""Document quality scoring with pooled word vectors and a small calibrated MLP."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from genoloom.functions.batches import to_binary_array, concat_bytes, vector
from genoloom.llm.corpus import (
    sample_labelled_examples,
    text_or_empty,
    with_derived_columns,
)
from genoloom.llm.network import MLPClassifier, fit_mlp
from genoloom.llm.random_indexing import WordVectors, learn_word_vectors
from genoloom.llm.tokens import text_udf


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and classifier used for scoring. Model size is independent of corpus size."""

    vectors: WordVectors
    network: MLPClassifier


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all documents and train the MLP on ``labels`` (``doc_id, label``).

    Training uses at most ``max_examples`` distinct labelled texts, with features from the text only.
    Null labels are ignored. Unless both classes are present, the model gives every text the same
    score, which is 0.5 if there are no labels at all.
    """
    vectors = learn_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
    features_udf = text_udf(
        lambda texts: to_binary_array(broadcast_vectors.value.pooled(texts)), "binary"
    )
    examples = sample_labelled_examples(docs, labels, max_examples)
    training_table = examples.select(
        "version", "label", features_udf("text").alias("features")
    ).toArrow()
    broadcast_vectors.destroy()
    sorted_table = training_table.sort_by(
        [("version", "ascending"), ("label", "ascending")]
    )
    features = np.frombuffer(concat_bytes(sorted_table["features"]), np.float32)
    features = features.reshape(-1, len(vectors.emphasis))
    network = fit_mlp(
        features, vector(sorted_table["label"]), vectors.emphasis, seed=seed
    )
    return QualityModel(vectors, network)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``quality_score`` (the probability of label 1) and ``accepted`` (score >= ``threshold``).

    Texts are not truncated. A null or empty text is scored as having no tokens.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_quality(texts: pa.Array) -> np.ndarray:
        return broadcast_model.value.network.probabilities(
            broadcast_model.value.vectors.pooled(texts)
        )

    scores = text_udf(predict_quality, "double")(text_or_empty())
    return with_derived_columns(
        docs, scores, lambda p: {"quality_score": p, "accepted": p >= threshold}
    )
