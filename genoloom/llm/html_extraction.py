"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al. 2020).

A page is represented as a sequence of leaf blocks. Each block's features are its tag path, hashed
words, and a few size and position measures. A bidirectional LSTM runs over the sequence, so every
block is classified with the whole page as context.

No manual labelling is required. Labels are inferred from the markup where it identifies the article,
and the training set is augmented with synthetic layouts generated from each page's words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import ceil_div, spans, to_batch
from genoloom.llm.corpus import sample_by_hash, with_derived_columns
from genoloom.llm.html_blocks import (
    BOILERPLATE_MASK,
    CUE_BIT,
    PATH_BITS,
    TAG_BIT,
    Block,
    Element,
    parse_blocks,
)
from genoloom.llm.html_layouts import generate_synthetic_page
from genoloom.llm.lstm import UNLABELLED, SequenceLabeller, fit_labeller
from genoloom.llm.tokens import Texts, lengths_to_offsets, text_udf
from genoloom.runtime import task_count

WORD_BUCKETS = 32

# Backpropagation through time is truncated to this many blocks of a page.
BLOCKS_PER_EXAMPLE = 128

_NUM_STRUCTURAL_FEATURES = 10
_NUM_FEATURES = PATH_BITS + WORD_BUCKETS + _NUM_STRUCTURAL_FEATURES
_HEADING_MASK = TAG_BIT["h1"] | TAG_BIT["h2"]


def fit_block_labeller(
    pages_df: DataFrame,
    known_text: str | None = None,
    max_examples: int = 1000,
    layouts: int = 2000,
) -> SequenceLabeller:
    """Train a labeller on up to ``max_examples`` distinct pages, sampled by hash, plus ``layouts``
    synthetic pages generated from their words.

    ``known_text`` optionally names a ground-truth text column. Where it is non-null, its lines
    provide the labels instead of the markup. Null ``html`` is treated as an empty page. Empty input
    produces an untrained labeller.
    """
    known_text_col = F.col(known_text) if known_text else F.lit(None)
    keyed_df = pages_df.select(
        F.xxhash64(_valid_html(), known_text_col).alias("key"),
        _valid_html().alias("html"),
        known_text_col.cast("string"),
    ).toDF("key", "html", "main_text")
    sampled_keys_df = sample_by_hash(
        keyed_df.select("key").distinct(), max_examples
    ).checkpoint()
    sampled_df = keyed_df.join(F.broadcast(sampled_keys_df), "key").dropDuplicates(
        ["key"]
    )
    layouts_per_page = ceil_div(layouts, max(sampled_keys_df.count(), 1))

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            yield to_batch(
                example=pa.array(
                    _generate_examples(**page, layouts=layouts_per_page), pa.binary()
                )
            )

    repartitioned_df = sampled_df.repartition(
        min(task_count(pages_df.sparkSession), ceil_div(max_examples, 64))
    )
    examples_df = sample_by_hash(
        repartitioned_df.mapInArrow(featurise_batches, "example binary"),
        max_examples + 2 * layouts,
    )
    serialised = sorted(examples_df.toArrow()["example"].to_pylist())
    examples = [
        np.frombuffer(buffer, np.float16).reshape(-1, _NUM_FEATURES + 1)
        for buffer in serialised
    ]
    return fit_labeller(examples, _NUM_FEATURES)


def extract_main_text(
    pages_df: DataFrame, labeller: SequenceLabeller, threshold: float = 0.5
) -> DataFrame:
    """Add columns for the article's ``text`` and ``n_chars``, and the whole page's ``block_scores``.

    Blocks scoring at least ``threshold`` are joined with newlines in document order; see
    ``parse_blocks`` for how blocks are defined. Pages are never truncated. Null or empty pages yield
    empty text. The result depends only on a row's ``html``, so duplicate rows get the same output.
    """

    def extract_batch(documents: pa.Array) -> dict[str, pa.Array]:
        parsed_pages = [parse_blocks(html) for html in documents.to_pylist()]
        lengths = np.array(list(map(len, parsed_pages)), np.int64)
        scores = labeller.probabilities(block_features(parsed_pages), lengths)
        offsets = lengths_to_offsets(lengths)
        article_blocks = map(
            compress, parsed_pages, np.split(scores >= threshold, offsets[1:-1])
        )
        return {
            "text": pa.array(
                ["\n".join(b.text for b in blocks) for blocks in article_blocks],
                pa.string(),
            ),
            "scores": pa.ListArray.from_arrays(offsets.astype(np.int32), scores),
        }

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_chars = F.length(result["text"]).cast("long")
        return {
            "text": result["text"],
            "n_chars": n_chars,
            "block_scores": result["scores"],
        }

    return with_derived_columns(
        pages_df,
        text_udf(extract_batch, "text string, scores array<float>")(_valid_html()),
        build_output_columns,
    )


def _valid_html() -> Column:
    return F.make_valid_utf8(F.coalesce("html", F.lit("")))


def block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return one feature row per block: path bits, hashed word frequencies, size and structure."""
    blocks = [block for page in pages for block in page]
    paths = np.array([block.element.path for block in blocks], np.int64)
    texts = pc.utf8_lower(pa.array([block.text for block in blocks], pa.large_string()))
    words = Texts.of(texts).words()
    flat_indices = words.rows() * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).astype(
        np.int64
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    structural = np.array([row for page in pages for row in _structural_features(page)])
    feature_groups = paths[:, None] >> np.arange(PATH_BITS) & 1, bucket_counts / (
        words.counts[:, None] + 2
    )
    log_word_counts = np.log1p(words.counts.clip(max=200)) / 3
    return np.column_stack(
        [
            *feature_groups,
            log_word_counts,
            structural.reshape(-1, _NUM_STRUCTURAL_FEATURES - 1),
        ]
    ).astype(np.float32)


def _structural_features(page: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's bias term, link density, end punctuation, nesting and container features."""
    total_prose = sum(len(block.text) * (1 - block.link_share) for block in page) + 1
    depths = [block.element.box.depth for block in page]
    next_shared_depths = [block.shared_depth for block in page[1:]] + [0]
    for block, prev_depth, depth, next_shared_depth in zip(
        page, [0, *depths], depths, next_shared_depths
    ):
        container = (block.element.box.parent or block.element).box
        depth_deltas = (
            prev_depth - block.shared_depth,
            depth - block.shared_depth,
            depth - next_shared_depth,
        )
        yield (
            1,
            block.link_share,
            block.text[-1] in ".!?",
            *(min(delta, 4) / 2 for delta in depth_deltas),
            container.prose / total_prose,
            container.has_headline,
            block.element.in_core,
        )


def infer_markup_labels(page: Sequence[Block]) -> list[int]:
    """Label each block from the markup: 1 (article), 0 (boilerplate) or ``UNLABELLED`` (unknown).

    The article is the landmark with the most non-boilerplate text, preferring those with a headline.
    """
    landmarks = _find_landmarks(page)
    text_lengths = {}
    for block, landmark in zip(page, landmarks):
        if landmark is not None and not block.element.path & BOILERPLATE_MASK:
            text_lengths[landmark] = text_lengths.get(landmark, 0) + len(block.text)
    article = max(
        text_lengths,
        key=lambda landmark: (landmark.has_headline, text_lengths[landmark]),
        default=None,
    )

    def label_block(block: Block, landmark: Element | None) -> int:
        path = block.element.path
        if (
            path & BOILERPLATE_MASK == CUE_BIT["header"]
            and path & _HEADING_MASK
            and landmark is not None
        ):
            return 1 if landmark is article else UNLABELLED
        if path & BOILERPLATE_MASK:
            return 0
        if landmark is None:
            return UNLABELLED if article is None or path & TAG_BIT["h1"] else 0
        is_confident = (
            landmark is article and landmark.tag == "article" and block.link_share < 0.5
        )
        return 1 if is_confident else UNLABELLED

    return list(map(label_block, page, landmarks))


def _find_landmarks(page: Sequence[Block]) -> list[Element | None]:
    """Return each block's innermost enclosing ``article``, or else its outermost landmark."""
    landmark_by_element: dict[Element | None, Element | None] = {None: None}
    for block in page:
        unresolved, element = [], block.element
        while element not in landmark_by_element:
            unresolved.append(element)
            element = element.parent
        for element in reversed(unresolved):
            parent_landmark = landmark_by_element[element.parent]
            is_outermost = (
                parent_landmark is None and element.path & CUE_BIT["landmark"]
            )
            landmark_by_element[element] = (
                element if element.tag == "article" or is_outermost else parent_landmark
            )
    return [landmark_by_element[block.element] for block in page]


def _generate_examples(
    key: int, html: str, main_text: str | None, layouts: int
) -> Iterator[bytes]:
    """Yield serialised training examples (features and labels) for a page and its synthetic layouts."""
    blocks = parse_blocks(html)
    if main_text is None:
        labels = infer_markup_labels(blocks)
    else:
        lines = set(main_text.split("\n"))
        labels = [block.text in lines for block in blocks]
    words = " ".join(block.text for block in blocks).split()
    pages, labels = zip(
        (blocks, labels),
        *(generate_synthetic_page(words, key + n) for n in range(layouts)),
    )
    rows = np.column_stack([block_features(pages), np.concatenate(labels)]).astype(
        np.float16
    )
    for page_rows in np.split(rows, lengths_to_offsets(list(map(len, pages)))[1:-1]):
        yield from (
            page_rows[span].tobytes()
            for span in spans(len(page_rows), BLOCKS_PER_EXAMPLE)
        )
