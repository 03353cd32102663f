"""Classify an offensive term as abusive or merely quoted, based on the surrounding words."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from genoloom.functions.batches import vector
from genoloom.llm.network import sigmoid
from genoloom.llm.tokens import Texts, Tokens

# English, German, French and Spanish cue words for direct address and reported or discussed speech.
SECOND_PERSON_WORDS = (
    "you your yourself u ur du dich dein ihr tu toi vous espèce eres tú usted".split()
)
REPORTING_WORDS = """
    said says say called calls calling wrote writes quoted quote quotes shouted described labelled
    word words term terms phrase slur insult means meaning defined
    sagte nannte schrieb wort begriff dit traité écrit mot terme dijo llamó escribió palabra término
""".split()

# Search windows in words: on each side for cues, and backwards for an opening quotation mark.
CUE_WINDOW = 6
QUOTE_WINDOW = 30

# Log odds of abuse for a term with no cues, and the prior weights (before training on labels) of
# the addressed, reported and quoted features.
BASE_LOG_ODDS = 2.0
PRIOR_CUE_WEIGHTS = np.array([2.0, -4.0, -3.5])

# Cue weight decays with distance; the last entry represents no cue within the window.
_PROXIMITY_WEIGHTS = np.append(1 - np.arange(CUE_WINDOW + 1) / (3 * CUE_WINDOW), 0)

# One (addressed, reported, quoted) feature row per possible context. Second-person cues are ignored
# for quoted terms, since a quoted "you" is not the author addressing someone.
CONTEXT_FEATURES = np.array(
    [
        (addressed, reported, 0)
        for addressed in _PROXIMITY_WEIGHTS
        for reported in _PROXIMITY_WEIGHTS
    ]
    + [(0, reported, 1) for reported in _PROXIMITY_WEIGHTS]
)
IS_UNQUOTED = CONTEXT_FEATURES[:, 2] == 0

# A term counts as targeted if a second-person word occurs at most this many words before it.
NAME_CALLING_WINDOW = 4

# A single quote between two letters is an apostrophe.
_QUOTATION_MARK = re.compile(
    r"""\"|“|”|„|«|»|‘|'(?:(?<!\w')|(?!\w))|’(?!\w)""".encode()
)
_CLAUSE_DELIMITERS = np.frombuffer(b".,;!\r\n", np.uint8)
_OPENING_QUOTE_PREFIXES = np.frombuffer(b" \t\r\n([:", np.uint8)


def abuse_probabilities(cue_weights: np.ndarray) -> np.ndarray:
    """Score each row of ``CONTEXT_FEATURES`` from 0 (quotation) to 1 (abuse)."""
    return sigmoid(BASE_LOG_ODDS + CONTEXT_FEATURES @ cue_weights)


def get_context_indices(
    texts: Texts, tokens: Tokens, words: pa.DictionaryArray, hit_indices: np.ndarray
) -> np.ndarray:
    """Return the ``CONTEXT_FEATURES`` row index for each token in ``hit_indices``."""
    rows = tokens.offsets.searchsorted(hit_indices, "right") - 1
    window_offsets = np.arange(-CUE_WINDOW, CUE_WINDOW + 1)
    window_indices = hit_indices[:, None] + window_offsets
    in_bounds = (window_indices >= tokens.offsets[rows, None]) & (
        window_indices < tokens.offsets[rows + 1, None]
    )
    neighbour_ids = vector(words.indices).take(window_indices, mode="clip")

    def nearest_cue_distance(cues: list[str]) -> np.ndarray:
        is_cue = vector(pc.is_in(words.dictionary, pa.array(cues)))
        return np.where(
            is_cue[neighbour_ids] & in_bounds, np.abs(window_offsets), CUE_WINDOW + 1
        ).min(axis=1)

    block_index = np.where(
        is_quoted(texts, tokens, hit_indices),
        len(_PROXIMITY_WEIGHTS),
        nearest_cue_distance(SECOND_PERSON_WORDS),
    )
    return block_index * len(_PROXIMITY_WEIGHTS) + nearest_cue_distance(REPORTING_WORDS)


def is_quoted(texts: Texts, tokens: Tokens, hit_indices: np.ndarray) -> np.ndarray:
    """Return whether an unclosed quotation starts within ``QUOTE_WINDOW`` words before each hit."""
    rows = tokens.offsets.searchsorted(hit_indices, "right") - 1
    lookback_indices = (hit_indices - QUOTE_WINDOW).clip(0)
    window_starts = np.where(
        lookback_indices > tokens.offsets[rows],
        tokens.starts[lookback_indices],
        texts.offsets[rows],
    )
    return _find_last_opening_quote(texts, tokens.starts[hit_indices]) >= window_starts


def is_name_calling(
    texts: Texts, tokens: Tokens, words: pa.DictionaryArray, hit_indices: np.ndarray
) -> np.ndarray:
    """Return whether each hit ends a clause addressing someone, as in "you are such a ...!"."""
    rows = tokens.offsets.searchsorted(hit_indices, "right") - 1
    preceding_indices = hit_indices[:, None] - 1 - np.arange(NAME_CALLING_WINDOW)
    is_second_person = vector(pc.is_in(words.dictionary, pa.array(SECOND_PERSON_WORDS)))
    is_addressed = is_second_person[
        vector(words.indices).take(preceding_indices, mode="clip")
    ]
    ends_clause = np.isin(
        texts.data.take(tokens.stops[hit_indices], mode="clip"), _CLAUSE_DELIMITERS
    )
    is_last = hit_indices + 1 == tokens.offsets[rows + 1]
    return (is_addressed & (preceding_indices >= tokens.offsets[rows, None])).any(
        axis=1
    ) & (ends_clause | is_last)


def _find_last_opening_quote(texts: Texts, positions: np.ndarray) -> np.ndarray:
    """Return the byte offset of the last quote before each position, or -1 if closing or absent."""
    quote_offsets = np.array(
        [match.start() for match in _QUOTATION_MARK.finditer(texts.data.data)], np.int64
    )
    is_opening = np.isin(
        texts.data[quote_offsets - 1], _OPENING_QUOTE_PREFIXES
    ) | np.isin(quote_offsets, texts.offsets)
    return np.append(-1, np.where(is_opening, quote_offsets, -1))[
        quote_offsets.searchsorted(positions)
    ]
