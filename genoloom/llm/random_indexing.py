"""Word vectors learned by random indexing (Kanerva et al. 2000), with per-document pooling.

Every token has a fixed sparse *index vector*, with a +1 and a -1 at positions given by its hash. A
token's *context vector* is the sum of its neighbours' index vectors across the corpus. Tokens are
case-sensitive, and a run of punctuation also counts as a token. Tokens are hashed into a fixed
number of rows, so the table size is independent of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from genoloom.functions.batches import (
    to_binary_array,
    binary_to_numeric_matrix,
    group_sorted_batches,
    spans,
    to_batch,
    vector,
)
from genoloom.llm.corpus import select_keyed_texts
from genoloom.llm.tokens import Texts, run_starts, split_text_batches
from genoloom.runtime import task_count

# Pooling includes token cosine similarity at these lags, to distinguish repetitive text from prose.
CONTEXT_OFFSETS = (1, 2, 3)

# Each task shuffles a full table of partial sums, so give it several chunks of this many documents.
DOCUMENTS_PER_PIECE = 25_000

# A token adds at most 2 to a sum, so this many tokens cannot overflow an int32 accumulator.
TOKENS_PER_TABLE = 1 << 28

_NUM_STRIPES = 256
_TOKENS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with a unit vector per token hash bucket, or zeros for an unseen bucket."""

    table: np.ndarray

    @property
    def emphasis(self) -> np.ndarray:
        """Weights for the pooled features, scaled so a whole vector counts as much as one scalar."""
        dimensions = self.table.shape[1]
        return np.repeat(
            [dimensions**-0.5, 1], [2 * dimensions, len(CONTEXT_OFFSETS) + 2]
        )

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's token vectors into a feature vector.

        The features are the mean, the standard deviation, the mean cosine similarity at each lag,
        the norm of the mean and the log token count.
        """
        tokens = Texts.of(texts).terms_and_marks()
        table_rows = _hash_to_rows(tokens.hashes(), len(self.table))
        doc_indices, counts = tokens.rows(), tokens.counts
        sums, squared_sums = np.zeros((2, len(texts), self.table.shape[1]))
        lag_similarities = np.zeros((len(texts), len(CONTEXT_OFFSETS)))
        for span in spans(len(table_rows), _TOKENS_PER_BATCH):
            extended_span = slice(span.start, span.stop + max(CONTEXT_OFFSETS))
            length = span.stop - span.start
            vectors = self.table.take(table_rows[extended_span], axis=0)
            rows = doc_indices[extended_span]
            doc_starts = run_starts(rows[:length])
            for row, doc_vectors in zip(
                rows[doc_starts], np.split(vectors[:length], doc_starts[1:])
            ):
                sums[row] += np.ones(len(doc_vectors), np.float32) @ doc_vectors
                squared_sums[row] += np.einsum("ij,ij->j", doc_vectors, doc_vectors)
            for column, lag in enumerate(CONTEXT_OFFSETS):
                cosines = np.einsum("ij,ij->i", vectors[:-lag], vectors[lag:])
                cosines = (cosines * (rows[:-lag] == rows[lag:]))[:length]
                lag_similarities[:, column] += np.bincount(
                    rows[: len(cosines)], cosines, len(texts)
                )
        means = sums / counts.clip(1)[:, None]
        stds = np.sqrt((squared_sums / counts.clip(1)[:, None] - means**2).clip(0))
        lag_similarities /= (counts[:, None] - CONTEXT_OFFSETS).clip(1)
        scalar_features = np.linalg.norm(means, axis=1), np.log1p(counts)
        return np.column_stack(
            [means, stds, lag_similarities, *scalar_features]
        ).astype(np.float32)


def learn_word_vectors(
    docs: DataFrame, rows: int = 1 << 16, dimensions: int = 48
) -> WordVectors:
    """Learn word vectors by summing token contexts over all documents. ``rows`` must be a multiple of 256."""
    num_partitions = task_count(docs.sparkSession, docs.count() // DOCUMENTS_PER_PIECE)
    texts = select_keyed_texts(docs).select("text").coalesce(num_partitions)
    schema = "stripe long, sums binary"
    flush_threshold = TOKENS_PER_TABLE
    partial_sums = texts.mapInArrow(
        lambda batches: _sum_context_vectors(
            batches, rows, dimensions, flush_threshold
        ),
        schema,
    )
    by_stripe = partial_sums.repartition("stripe").sortWithinPartitions("stripe")
    stripes = by_stripe.mapInArrow(
        lambda batches: _merge_and_normalise_stripes(batches, dimensions), schema
    )
    collected = stripes.toArrow()
    table = np.zeros((_NUM_STRIPES, rows // _NUM_STRIPES * dimensions), np.float32)
    if collected.num_rows:
        table[vector(collected["stripe"])] = binary_to_numeric_matrix(
            collected["sums"], np.float32
        )
    return WordVectors(table.reshape(rows, dimensions))


def _hash_to_rows(hashes: np.ndarray, rows: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64) * rows >> 32


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch], rows: int, dimensions: int, flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial context sums, flushing once they reach ``flush_threshold`` tokens.

    The sums are integers, so the result does not depend on aggregation order.
    """
    sums = np.zeros(rows * dimensions, np.int32)
    num_tokens = 0
    for batch in split_text_batches(batches):
        tokens = Texts.of(batch["text"]).terms_and_marks()
        hashes = tokens.hashes()
        doc_indices = tokens.rows()
        row_offsets = _hash_to_rows(hashes, rows) * dimensions
        same_doc = (doc_indices[1:] == doc_indices[:-1]).astype(np.int32)
        # Each token has separate index vectors for its roles as left and right neighbour.
        positions = (
            hashes.view(np.uint8).reshape(-1, 8)[:, :4].T.astype(np.int32) * dimensions
            >> 8
        )
        for sign, left_positions, right_positions in (
            (same_doc, *positions[:2]),
            (-same_doc, *positions[2:]),
        ):
            np.add.at(sums, row_offsets[1:] + left_positions[:-1], sign)
            np.add.at(sums, row_offsets[:-1] + right_positions[1:], sign)
        num_tokens += len(hashes)
        if num_tokens >= flush_threshold:
            yield _split_into_stripes(sums)
            sums, num_tokens = np.zeros_like(sums), 0
    if num_tokens:
        yield _split_into_stripes(sums)


def _split_into_stripes(sums: np.ndarray) -> pa.RecordBatch:
    return to_batch(
        stripe=np.arange(_NUM_STRIPES),
        sums=to_binary_array(sums.reshape(_NUM_STRIPES, -1)),
    )


def _merge_and_normalise_stripes(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for (stripe,), stripe_batches in group_sorted_batches(batches, ["stripe"]):
        partial_sums = (
            binary_to_numeric_matrix(batch["sums"], np.int32).sum(axis=0)
            for batch in stripe_batches
        )
        vectors = sum(partial_sums).reshape(-1, dimensions).astype(float)
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)
        yield to_batch(
            stripe=np.array([stripe]),
            sums=to_binary_array(unit_vectors.astype(np.float32)[None]),
        )
