"""Byte-level BPE encoding with the ``tokenizers`` library, cached to avoid re-encoding repeated words."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from duskline.llm import ragged
from duskline.llm.words import HASH_BASE, SPACE, WHITE_SPACE, mix64

CACHE_SLOTS = 1 << 21
CACHE_IDS = 1 << 23
PIECES_PER_CALL = 256

_KEY_BYTES = 23
_UNSURE, _BLANK, _LETTER, _MARK, _WIDE = range(5)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class ByteLevelEncoder:
    """Caching encoder that produces the same ids as running the tokenizer on whole texts.

    Texts are split only where the tokenizer's own regex is guaranteed to split them, and the ids of short pieces are
    cached in a fixed-size hash table. Keys hold the pieces' bytes, so hash collisions cannot cause false hits.
    """

    def __init__(
        self, definition: str, slots: int = CACHE_SLOTS, pool_size: int = CACHE_IDS
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            i: len(token.content.encode())
            for i, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())
        self._slots = np.zeros((slots, 4), np.uint64)
        self._pool = np.empty(pool_size, np.uint32)
        self._pooled = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with each text's offset into it."""
        data, text_offsets = ragged.from_binary(texts)
        split_offsets = _find_safe_split_offsets(data, text_offsets)
        self._reserve(len(data))
        keys = _build_cache_keys(data, split_offsets)
        hashes = (mix64(keys[0]) + keys[1]) * np.uint64(HASH_BASE) + keys[2]
        slots = (mix64(hashes) % len(self._slots)).view(np.int64)
        *cached_keys, pool_refs = self._slots.take(slots, axis=0).T
        lengths = np.diff(split_offsets)
        misses = np.flatnonzero(
            (cached_keys[0] ^ keys[0])
            | (cached_keys[1] ^ keys[1])
            | (cached_keys[2] ^ keys[2])
        )

        pieces = ragged.to_binary(data, split_offsets).take(misses).dictionary_encode()
        pool_refs[misses] = self._add_to_pool(pieces.dictionary)[
            pieces.indices.to_numpy()
        ]
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        self._slots[slots[cacheable]] = np.column_stack(
            [column[cacheable] for column in (*keys, pool_refs)]
        )

        counts = (pool_refs & 0xFFFFFFFF).view(np.int64)
        ids = self._pool[ragged.concat_ranges((pool_refs >> 32).view(np.int64), counts)]
        return (
            ids,
            ragged.counts_to_offsets(counts)[
                np.searchsorted(split_offsets, text_offsets)
            ],
        )

    def _reserve(self, n_ids: int) -> None:
        """Clear the cache and reallocate the pool if it cannot fit ``n_ids`` more ids."""
        if self._pooled + n_ids > len(self._pool):
            self._slots.fill(0)
            self._pool, self._pooled = (
                np.empty(max(len(self._pool), n_ids), np.uint32),
                0,
            )

    def _add_to_pool(self, pieces: pa.Array) -> np.ndarray:
        """Encode pieces into the pool and return each one's pool offset and token count, packed into one integer."""
        strings = pieces.cast(pa.string()).to_pylist()
        batches = (
            strings[start : start + PIECES_PER_CALL]
            for start in range(0, len(strings), PIECES_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode([batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        offsets = np.searchsorted(
            ragged.counts_to_offsets(self._token_bytes[ids]),
            ragged.from_binary(pieces)[1],
        )
        pool_refs = (self._pooled + offsets[:-1]) << 32 | np.diff(offsets)
        self._pool[self._pooled : self._pooled + len(ids)] = ids
        self._pooled += len(ids)
        return pool_refs.view(np.uint64)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file and validate that it is plain byte-level BPE, for which splitting texts is safe."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    for token in config["added_tokens"]:
        token_bytes = np.frombuffer(token["content"].encode(), np.uint8)
        is_unsplit = (
            len(_find_safe_split_offsets(token_bytes, np.array([0, len(token_bytes)])))
            == 2
        )
        is_plain = (
            is_plain
            and is_unsplit
            and token["content"][0] == "<"
            and not (token["lstrip"] or token["rstrip"])
        )
    if config["normalizer"] or not is_plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return definition


def _byte_class(code: int) -> int:
    """Classify a byte. Angle brackets and pipes are ``_UNSURE``: they delimit special tokens, which must not be split."""
    if code >= 0x80:
        return (
            _WIDE if code >= 0xC0 and code not in _UNICODE_SPACE_LEAD_BYTES else _UNSURE
        )
    if code in WHITE_SPACE:
        return _BLANK
    if code < SPACE or code in b"<|_>":
        return _UNSURE
    return _LETTER if chr(code).isalpha() else _MARK


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets at which a match of the byte-level regex always ends, regardless of the wider context.

    These are: after a letter followed by whitespace or punctuation, before the last character of a whitespace run,
    and after that character unless it is a space, which attaches to the next word.
    """
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    current = classes[:-1]
    following = classes[1:].copy()
    following[text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1] = (
        _UNSURE
    )
    is_last_blank = (current == _BLANK) & (following >= _LETTER)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (current == _LETTER) & (
        (following == _BLANK) | (following == _MARK)
    ) | is_last_blank & (data[:-1] != SPACE)
    is_split[:-2] |= is_last_blank
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _build_cache_keys(data: np.ndarray, split_offsets: np.ndarray) -> list[np.ndarray]:
    """Pack each piece's first 23 bytes and its length, capped at 24, into three integers."""
    padded = np.append(data, np.zeros(24, np.uint8))
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    lengths = np.minimum(np.diff(split_offsets), _KEY_BYTES + 1)
    masks = (
        np.arange(24) < np.arange(_KEY_BYTES + 2).clip(max=_KEY_BYTES)[:, None]
    ) * np.uint8(0xFF)
    keys = [
        byte_windows[split_offsets[:-1] + 8 * i] & mask[lengths]
        for i, mask in enumerate(masks.view("<u8").T)
    ]
    keys[2] |= lengths.view(np.uint64) << 56
    return keys
