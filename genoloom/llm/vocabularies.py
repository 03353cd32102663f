"""Encode text columns with two pretrained tokenizers, tracking the bytes of each token.

Neither tokenizer type merges a word with the following space or newline. Texts are therefore split
at those boundaries, and each distinct word is encoded once per batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from genoloom import storage
from genoloom.errors import InputError
from genoloom.functions.batches import vector
from genoloom.llm.tokens import Texts, to_binary_array, lengths_to_offsets

# Number of words concatenated into one tokenizer input, to amortise the per-call overhead.
_WORDS_PER_PASSAGE = 64

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_SPACE_PENULTIMATE_BYTES = np.frombuffer(bytes.fromhex("80 81 9A A0 C2"), np.uint8)


class Vocabulary(NamedTuple):
    """The bytes of each token id, and a function that encodes texts verbatim into token ids."""

    spellings: pa.Array
    encode: Callable[[list[str]], list[list[int]]]

    @property
    def lengths(self) -> np.ndarray:
        return vector(pc.binary_length(self.spellings))

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, or an empty list if the word doesn't round-trip."""
        buffer = Texts.of(words)
        concatenated = Texts(buffer.data, buffer.offsets[[0, -1]])
        must_split = ~np.isin(buffer.offsets, word_starts(concatenated), kind="table")
        for step in (_WORDS_PER_PASSAGE, 1):
            must_split[::step] = True
            passages = to_binary_array(buffer.data, np.diff(buffer.offsets[must_split]))
            texts = vector(passages.cast(pa.string())).tolist()
            ids = pa.array(self.encode(texts), pa.list_(pa.int32()))
            tokens = pa.ListArray.from_arrays(
                ids.offsets, self.spellings.take(ids.values)
            )
            is_lossless = pc.equal(pc.binary_join(tokens, b""), passages)
            if not is_lossless.false_count:
                offsets = lengths_to_offsets(
                    self.lengths[vector(ids.values)]
                ).searchsorted(buffer.offsets)
                return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.values)
        return pc.if_else(is_lossless, ids, pa.scalar([], ids.type))


def _load_byte_level_vocabulary(content: bytes) -> Vocabulary:
    """Load a byte-level BPE: printable bytes map to themselves, the rest in order from U+0100."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    placeholders = count(0x100)
    is_printable = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    byte_decoder = {
        (byte if is_printable[byte] else next(placeholders)): byte
        for byte in range(256)
    }
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    token_bytes = [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]

    def encode(texts: list[str]) -> list[list[int]]:
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        return [encoding.ids for (encoding,) in encodings]

    return Vocabulary(pa.array(token_bytes), encode)


def _load_sentencepiece_vocabulary(content: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=content)

    def get_token_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace("▁", " ").encode()

    # SentencePiece prepends a space to its input. Prefix a newline to absorb it, then drop both.
    num_prefix_tokens = len(model.encode("\n"))
    return Vocabulary(
        pa.array(map(get_token_bytes, range(model.get_piece_size())), pa.binary()),
        lambda texts: [model.encode("\n" + text)[num_prefix_tokens:] for text in texts],
    )


def word_starts(texts: Texts) -> np.ndarray:
    """Return the offsets of text starts and of spaces or newlines known to follow non-whitespace."""
    data = texts.data
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_start[1:] & (data >= 0x80)) + 1
    is_start[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _SPACE_PENULTIMATE_BYTES
    )
    is_start[texts.offsets] = True
    return np.flatnonzero(is_start[:-1])


class EncodedTexts(NamedTuple):
    """Flattened tokens of a batch of texts; text ``i`` has tokens ``offsets[i]:offsets[i + 1]``."""

    ids: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def of_texts(self, rows: slice) -> EncodedTexts:
        offsets = self.offsets[rows.start : rows.stop + 1]
        token_slice = slice(offsets[0], offsets[-1])
        return EncodedTexts(
            self.ids[token_slice], self.lengths[token_slice], offsets - offsets[0]
        )


@dataclass(frozen=True)
class TokenizerPair:
    """File contents of tokenizers A and B, held in memory so executors don't need the files."""

    files: tuple[bytes, bytes]

    @classmethod
    def load(
        cls,
        file_a: str = "byte_bpe_50k.json",
        file_b: str = "piece_bpe_32k.model",
        folder: str | None = None,
    ) -> TokenizerPair:
        """Load two tokenizers, each a JSON byte-level BPE or a byte-fallback SentencePiece model.

        ``folder`` is a local path on the application's machine unless it is a URI. It defaults to
        the ``TOKENIZER_DIR`` environment variable.
        """
        folder = folder or os.environ["TOKENIZER_DIR"]
        folder = folder if ":/" in folder else f"file:{os.path.abspath(folder)}"
        return cls(
            tuple(storage.read_bytes(f"{folder}/{name}") for name in (file_a, file_b))
        )

    def __reduce__(self) -> tuple:
        return _get_cached_tokenizer_pair, (self.files,)

    @cached_property
    def vocabularies(self) -> list[Vocabulary]:
        vocabularies = [
            (
                _load_byte_level_vocabulary
                if f.startswith(b"{")
                else _load_sentencepiece_vocabulary
            )(f)
            for f in self.files
        ]
        for vocabulary in vocabularies:
            tokens = Texts.of(vocabulary.spellings)
            if not np.isin(word_starts(tokens), tokens.offsets).all():
                raise InputError("a tokenizer has tokens that reach across words")
        return vocabularies

    @cached_property
    def size(self) -> int:
        """The larger vocabulary size, an exclusive upper bound on both tokenizers' ids."""
        return max(len(vocabulary.spellings) for vocabulary in self.vocabularies)

    @cached_property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.size - 1)

    def encode(self, texts: pa.Array) -> list[EncodedTexts]:
        """Encode each text, prefixed with a space, using both tokenizers. A text gets no tokens if
        it is empty or doesn't round-trip exactly through both.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        buffer = Texts.of(prefixed)
        starts = word_starts(buffer)
        words = to_binary_array(buffer.data, np.diff(starts, append=len(buffer.data)))
        words, word_offsets = words.dictionary_encode(), starts.searchsorted(
            buffer.offsets
        )
        encodings = [
            vocabulary.encode_words(words.dictionary)
            for vocabulary in self.vocabularies
        ]

        is_unencodable = (
            np.minimum(*(vector(encoding.value_lengths()) for encoding in encodings))
            == 0
        )
        unencodable_idx = np.flatnonzero(is_unencodable[vector(words.indices)])
        word_counts = np.diff(word_offsets)
        is_valid = np.ones(len(texts), bool)
        is_valid[word_offsets.searchsorted(unencodable_idx, "right") - 1] = False
        valid_word_ids = vector(words.indices)[is_valid.repeat(word_counts)]
        valid_offsets = lengths_to_offsets(word_counts * is_valid)

        def gather_tokens(encoding: pa.Array, vocabulary: Vocabulary) -> EncodedTexts:
            ids_by_word = encoding.take(valid_word_ids)
            ids = vector(ids_by_word.flatten())
            return EncodedTexts(
                ids,
                vocabulary.lengths.take(ids),
                vector(ids_by_word.offsets)[valid_offsets],
            )

        return list(map(gather_tokens, encodings, self.vocabularies))


# Tasks on the same worker share one cached pair, so its models are loaded only once.
@lru_cache(1)
def _get_cached_tokenizer_pair(files: tuple[bytes, bytes]) -> TokenizerPair:
    return TokenizerPair(files)
