"""Batch text tokenization using a serialized tokenizer from the ``tokenizers`` library."""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwise.functions.arrays import sizes_to_offsets, concat_ranges, to_vector

MAX_CACHE_BYTES = 48 << 20

_PIECES_PER_CALL = 64
_ID_LISTS = pa.list_(pa.uint32())

_IS_ALPHANUMERIC = 1
_IS_PUNCTUATION = 2
_IS_SPACE = 4
_IS_VISIBLE = 8
# UTF-8 lead bytes, excluding any that can start a whitespace character.
_VISIBLE_LEAD_BYTES = {*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}


class TextEncoder:
    """Encode texts to exactly the same ids as ``tokenizers``, without adding special tokens, truncating or padding.

    Byte-level BPE never merges across the start of a word or of punctuation. For these tokenizers, texts are split
    into pieces at those boundaries, and only cache misses are passed to the library. The cache is limited to about
    ``max_memo_bytes``.
    """

    def __init__(self, definition: str, max_memo_bytes: int = MAX_CACHE_BYTES) -> None:
        self._definition = definition
        self._max_memo_bytes = max_memo_bytes
        self._byte_flags = _byte_flags(json.loads(definition))
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], _ID_LISTS)
        self._tokenizer = self._token_bytes = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._tokenizer is None:
            self._load()
        if self._byte_flags is None:
            return self._from_library(texts.to_pylist())
        source = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_offsets = sizes_to_offsets(to_vector(pc.binary_length(texts)))
        is_piece_start = self._opens_piece(source)
        is_piece_start[text_offsets] = True
        offsets = np.flatnonzero(is_piece_start).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(source)],
        )
        encoded = pieces.dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return to_vector(ids.flatten()), np.diff(
            to_vector(ids.offsets)[np.searchsorted(offsets, text_offsets)]
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        self._token_bytes = np.bincount(
            list(token_lengths), list(token_lengths.values())
        ).astype(np.int64)

    def _opens_piece(self, source: bytes) -> np.ndarray:
        """Flag each byte offset, including the end, at which the tokenizer splits regardless of wider context."""
        flags = np.frombuffer(
            b"\0" + source.translate(self._byte_flags) + b"\0\0", np.uint8
        )
        previous = flags[:-2]
        current = flags[1:-1]
        following = flags[2:]
        is_word_start = (current & _IS_SPACE > 0) & (following & _IS_VISIBLE > 0)
        return is_word_start | (previous & _IS_ALPHANUMERIC > 0) & (
            current & _IS_PUNCTUATION > 0
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct pieces, encoding and caching any misses.

        A full cache evicts its newer half, since frequent pieces tend to appear early.
        """
        if self._pieces.nbytes + self._ids.nbytes > self._max_memo_bytes:
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = pc.index_in(self._pieces, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[to_vector(input_indices.drop_null())] = np.flatnonzero(
            to_vector(input_indices.is_valid())
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, self._learn(misses)])
        return self._ids.take(cache_indices)

    def _learn(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in batches, concatenating only at word starts, then split the ids by piece byte length."""
        source = b"".join(pieces.to_pylist())
        byte_offsets = sizes_to_offsets(to_vector(pc.binary_length(pieces)))
        can_concat = self._opens_piece(source)[byte_offsets[:-1]] & (
            np.diff(byte_offsets) > 1
        )
        can_concat[::_PIECES_PER_CALL] = False
        bounds = [*byte_offsets[:-1][~can_concat].tolist(), len(source)]
        ids, _ = self._from_library(
            [source[start:stop].decode() for start, stop in pairwise(bounds)]
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _from_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so that the library stays on the task's own thread.
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


def _byte_flags(definition: dict) -> bytes | None:
    """Build the per-byte flag table used to split texts, or return None if splitting could change the token ids."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    reserved_chars = "".join(token["content"] for token in added_tokens)
    if not (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and definition["normalizer"] is None
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and all("!" <= character <= "~" for character in reserved_chars)
    ):
        return None
    reserved_first_chars = {token["content"][0] for token in added_tokens}

    def classify_byte(byte: int) -> int:
        character = chr(byte)
        return (
            _IS_ALPHANUMERIC * (character.isascii() and character.isalnum())
            + _IS_PUNCTUATION
            * (
                character.isascii()
                and not character.isalnum()
                and character not in reserved_chars
            )
            + _IS_SPACE * (character == " ")
            + _IS_VISIBLE
            * (byte in _VISIBLE_LEAD_BYTES and character not in reserved_first_chars)
        )

    return bytes(map(classify_byte, range(256)))
