"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketloom.llm.corpus import to_utf8
from basketloom.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    slices_by_weight,
    concat_ranges,
)
from basketloom.llm.kernels.batches import (
    Batches,
    binary_column,
    release_memory,
    split_batches,
)

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_IDS_PER_BATCH = 2**18
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_SENTENCE_PUNCTUATION = ".,;:!?"


class TextEncoder:
    """Encoder that passes each full text to the tokenizer."""

    batch_bytes = 2**18

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        encodings = self._tokenizer.encode_batch_fast(
            _decode_utf8(texts), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


class WordEncoder(TextEncoder):
    """Encoder that tokenizes each distinct word once, for tokenizers that discard whitespace.

    It produces the same ids as ``TextEncoder`` several times faster. Normalization and pre-tokenization dominate a
    tokenizer's runtime, so this class precomputes how each Latin letter is normalized inside a word and which
    punctuation marks are split off. Words made up of only those characters go directly to the tokenizer's model.
    """

    batch_bytes = 2**23

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        parts_by_letter = {
            letter: self._split(f"a{letter}a") for letter in _LATIN_LETTERS
        }
        self._spelling = {
            ord(letter): parts[0][1:-1]
            for letter, parts in parts_by_letter.items()
            if len(parts) == 1
        }
        self._plain = f"[{''.join(map(chr, self._spelling))}]+"
        self._marks = "|".join(
            re.escape(mark)
            for mark in _SENTENCE_PUNCTUATION
            if self._split(f"a{mark}") == ["a", mark]
        )

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Check that the tokenizer discards whitespace and no added token can span words or match in a plain word."""
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        parts = (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(" a  b\t\r\n\v\fc ")]
            if pre_tokenizer
            else []
        )
        return parts == ["a", "b", "c"] and all(
            re.fullmatch(r"[<\[]\S+", token.content) for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        return _encode_by_word(texts.view(pa.string()), self._encode_with_marks)

    def _encode_with_marks(self, words: pa.Array) -> pa.Array:
        spaced = pc.replace_substring_regex(
            words, f"^({self._plain})({self._marks})$", r"\1 \2"
        )
        return _encode_by_word(spaced, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = re.compile(self._plain).fullmatch
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if is_plain(word):
                return [token.id for token in tokenize(word.translate(self._spelling))]
            return self._tokenizer.encode(word, add_special_tokens=False).ids

        return pa.array(map(encode_word, _decode_utf8(words)), _TOKEN_IDS_TYPE)

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of at most ``max_tokens`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned 32-bit integers and
    ``start`` is the piece's token offset in the document. ``tokenizer_path`` is a ``tokenizers`` JSON file on the
    driver.

    Every row is treated as a document, including duplicates and rows with a null id. A null or empty text yields only
    ``eos_id``. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A tokenizer's word cache is not freed with it, so broadcast it to load one per worker instead of one per task.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize(batches: Batches) -> Batches:
        encoder = (
            WordEncoder if WordEncoder.suits(broadcast_tokenizer.value) else TextEncoder
        )(broadcast_tokenizer.value)
        for batch in split_batches(batches, encoder.batch_bytes):
            encoded = encoder.encode(batch["utf8"])
            release_memory()
            for row_slice in slices_by_weight(
                encoded.value_lengths().to_numpy(), _IDS_PER_BATCH
            ):
                yield _pieces(
                    batch["doc_id"][row_slice], encoded[row_slice], max_tokens, eos_id
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), to_utf8())
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once, then concatenate the token ids of each text's words."""
    words = pc.ascii_split_whitespace(texts)
    distinct = words.flatten().dictionary_encode()
    ids = encode(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.view(pa.binary()).to_pylist()
    ]


def _pieces(
    doc_ids: pa.Array, encoded: pa.Array, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())
    ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], eos_id)
    n_ids = np.diff(offsets) + 1
    n_pieces = -(-n_ids // max_tokens)
    rows = parent_indices(lengths_to_offsets(n_pieces))
    piece = concat_ranges(0, n_pieces)
    length = np.minimum(n_ids[rows] - piece * max_tokens, max_tokens)
    position_columns = {
        "doc_id": doc_ids.take(rows),
        "piece": piece.astype(np.int32),
        "start": piece * max_tokens,
    }
    packed = binary_column(ids.astype("<u4", copy=False), lengths_to_offsets(length))
    return pa.record_batch({**position_columns, "length": length, "ids": packed})
