"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import codecs
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from skygauge.llm.arrays import (
    buffers,
    expand_groups,
    from_buffers,
    counts_to_offsets,
    python_values,
)
from skygauge.llm.corpus import flat_map_texts

TOKEN_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 400_000

_WORDS_PER_CALL = 2000
# Leading bytes of UTF-8 characters that cannot be whitespace.
_IS_WORD_START = np.array(
    [
        0x21 <= byte <= 0x7E or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        for byte in range(256)
    ]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_SENTENCE_PUNCTUATION = ".,;:!?"
_BOUNDARY_CANDIDATE_TABLE = bytes(
    chr(byte) in " \n" + _SENTENCE_PUNCTUATION for byte in range(256)
)
# Latin letters with an optional leading space, which the pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map visible bytes to themselves and the rest to U+0100 onwards.
_REMAPPED_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _REMAPPED_BYTES.index(n) if n in _REMAPPED_BYTES else n)
    for n in range(256)
)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Encode each text, append ``eos_id`` and split into pieces of at most ``max_length`` tokens.

    Each piece has a ``doc_id``, a ``piece`` index, a ``start`` offset in the document, a ``length``
    and ``ids`` as little-endian uint32. Only a document's first piece can be shorter than
    ``max_length``. ``tokenizer_file`` is read on the driver and serialized with the tasks.

    Rows are encoded independently, regardless of id. Null or empty text yields only ``eos_id``.
    """
    encoder = _CachingEncoder(Path(tokenizer_file).read_text("utf-8"))

    def encode_and_split(batch: pa.RecordBatch, texts: pa.Array) -> dict:
        ids, offsets = encoder.encode(texts)
        token_counts = np.diff(offsets) + 1
        row_idx, piece_idx = expand_groups(-(-token_counts // max_length))
        first_lengths = ((token_counts - 1) % max_length + 1)[row_idx]
        lengths = np.where(piece_idx == 0, first_lengths, max_length)
        ids = np.insert(ids, offsets[1:], eos_id).view(np.uint8)
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx,
            "start": first_lengths + piece_idx * max_length - lengths,
            "length": lengths,
            "ids": from_buffers(
                ids,
                counts_to_offsets(lengths) * TOKEN_DTYPE.itemsize,
                pa.large_binary(),
            ),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return flat_map_texts(docs.select("doc_id", "text"), encode_and_split, schema)


def _splits_before_words(config: dict) -> bool:
    """Return whether the tokenizer is byte-level and always splits before a word's leading space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(
            token["content"].isascii()
            and not token["content"].isalpha()
            and not any(token["content"].encode().translate(_BOUNDARY_CANDIDATE_TABLE))
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _word_start_bytes(config: dict) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed to start a word.

    The first bytes of added tokens are excluded because whitespace before them is not split.
    """
    is_word_start = _IS_WORD_START.copy()
    is_word_start[
        [token["content"].encode()[0] for token in config["added_tokens"]]
    ] = False
    return is_word_start


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer splits regardless of context.

    Boundaries fall before the last space or newline preceding a word, after such a newline, and
    between a letter and sentence punctuation.
    """
    candidates = (
        np.flatnonzero(
            np.frombuffer(
                data[1:-1].tobytes().translate(_BOUNDARY_CANDIDATE_TABLE), bool
            )
        )
        + 1
    )
    is_whitespace = data[candidates] <= ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    space_idx = candidates[
        is_whitespace
        & is_word_start[data[candidates + 1]]
        & ~is_boundary[candidates + 1]
    ]
    punct_idx = candidates[~is_whitespace & _IS_LETTER[data[candidates - 1]]]
    for boundaries in (
        space_idx,
        space_idx[data[space_idx] == ord("\n")] + 1,
        punct_idx,
    ):
        is_boundary[boundaries] = True
    return np.flatnonzero(is_boundary)


class _CachingEncoder:
    """Per-task tokenizer that caches word encodings when doing so produces identical ids."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _splits_before_words(config)
        self._openers = _word_start_bytes(config)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        if not self._by_word:
            encoded = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encoded]
            return np.concatenate(ids), counts_to_offsets(list(map(len, ids)))
        data, text_offsets = buffers(texts)
        boundaries = _find_word_boundaries(data, text_offsets, self._openers)
        words = from_buffers(data, boundaries).dictionary_encode()
        ids, offsets = buffers(
            self._look_up(python_values(words.dictionary)).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _look_up(self, words: list[str]) -> pa.Array:
        encodings = list(map(self._remembered.get, words))
        cache_misses = [idx for idx, ids in enumerate(encodings) if ids is None]
        for begin in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[begin : begin + _WORDS_PER_CALL]
            new_words = [words[idx] for idx in indices]
            new_ids = self._encode_words(new_words)
            for idx, ids in zip(indices, new_ids):
                encodings[idx] = ids
            if len(self._remembered) < WORD_CACHE_SIZE:
                self._remembered.update(zip(new_words, new_ids))
        return pa.array(encodings, pa.large_binary())

    def _encode_words(self, words: list[str]) -> list[bytes]:
        tokenize, ids = self._tokenizer.model.tokenize, []
        for word in words:
            if _PLAIN_WORD_PATTERN.fullmatch(word):
                byte_level_word, _ = codecs.charmap_decode(
                    word.encode(), "strict", _BYTE_TO_UNICODE
                )
                ids += [token.id for token in tokenize(byte_level_word)]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
        ids = np.array(ids, TOKEN_DTYPE)
        _, word_offsets = buffers(pa.array(words, pa.large_string()))
        offsets = (
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), word_offsets)
            * TOKEN_DTYPE.itemsize
        )
        return python_values(
            from_buffers(ids.view(np.uint8), offsets, pa.large_binary())
        )
