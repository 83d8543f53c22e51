"""Bulk byte-level BPE tokenization that encodes each distinct word once and caches the result."""

import json
import os
import re
from collections.abc import Callable, Iterable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sluice.llm.arrays import (
    concat_lists,
    strings_from_buffers,
    flatten_bytes,
    sizes_to_offsets,
)

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 64

# A single pre-token of Latin, Greek or Cyrillic letters, stable across Unicode versions.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"
# This byte never occurs in valid UTF-8.
_SEPARATOR_BYTE = 0xFF
# A byte-level vocabulary maps printable bytes to themselves, and the rest to U+0100 and above.
_IS_PRINTABLE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xA1:0xAD, 0xAE:0x100])
_BYTE_CHARS = np.where(
    _IS_PRINTABLE, np.arange(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")


def read_tokenizer(path: str) -> str:
    """Read and validate a ``tokenizers`` file, and return its JSON.

    The JSON is serialized with the tasks, so executors do not need a copy of the file.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    contents = pa.array([token["content"] for token in added], pa.string())
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(spec[step] for step in ("normalizer", "truncation", "padding"))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and len(_word_offsets(*flatten_bytes(contents))) == len(contents) + 1
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class WordEncoder:
    """Encodes batches of words as token ids.

    ``tokenizers`` spends much of its time on per-call overhead and pre-tokenization, so words are
    batched, and those that are already a single pre-token go directly to the BPE model.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core, but the library would start one thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        model = self._tokenizer.model
        vocabulary = self._tokenizer.get_vocab()
        added = self._tokenizer.get_added_tokens_decoder()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added)] = [
            len(token.content.encode()) for token in added.values()
        ]

        separator = chr(_SEPARATOR_BYTE)
        self._model = Tokenizer(model)
        self._barrier_id = vocabulary.get(separator)
        self._merges_runs = (
            [token for token in vocabulary if separator in token] == [separator]
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and not model.ignore_merges
            and not any(
                re.match(_PLAIN_WORD, f"{token.content}a") for token in added.values()
            )
        )

    def __call__(self, words: pa.Array) -> pa.ListArray:
        if not self._merges_runs:
            return self._part_and_merge(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        ids = [
            self._part_and_merge(words.filter(~is_plain)),
            self._merge(words.filter(is_plain)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _merge(self, pretokens: pa.Array) -> pa.ListArray:
        """Encode pre-tokens delimited by a byte that never merges, then split the ids on it."""
        data, offsets = flatten_bytes(pretokens)
        code_points = _BYTE_CHARS.take(np.insert(data, offsets[1:], _SEPARATOR_BYTE))
        text = code_points.tobytes().decode("utf-16-le")
        starts = (offsets + np.arange(len(offsets)))[::_WORDS_PER_CALL].tolist()
        ids = _encode_texts(
            self._model, (text[a:b] for a, b in pairwise([*starts, len(text)]))
        )
        separators = np.flatnonzero(ids == self._barrier_id)
        ends = separators - np.arange(len(separators))
        return pa.ListArray.from_arrays(np.append(0, ends), np.delete(ids, separators))

    def _part_and_merge(self, words: pa.Array) -> pa.ListArray:
        """Encode words with the full tokenizer, then split the ids by byte offset.

        Adjacent words are concatenated where the pre-tokenizer would split them anyway.
        """
        data, offsets = flatten_bytes(words)
        is_boundary = ~np.isin(offsets, _word_offsets(data, offsets[:1]))
        is_boundary[::_WORDS_PER_CALL] = is_boundary[-1] = True
        ids = _encode_texts(
            self._tokenizer,
            strings_from_buffers(data, offsets[is_boundary]).to_pylist(),
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets, ids)


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> np.ndarray:
    encoded = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for (encoding,) in encoded), np.int32
    )


class WordCache:
    """Maps each text to the concatenated integer lists of its words, caching recent words.

    Texts are split only where the tokenizer's own regex always splits, so the result is the same as
    processing each text whole.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.ListArray]):
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._lists = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return one list per text, treating null as empty."""
        if self._words.nbytes + self._lists.nbytes > _CACHE_BYTES:
            self._forget()
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = strings_from_buffers(data, word_offsets).dictionary_encode()

        # Build the hash table on the batch, which has far fewer words than the cache.
        batch_indices = pc.index_in(self._words, words.dictionary)
        slots = np.full(len(words.dictionary), -1, np.int32)
        slots[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.dictionary.take(misses))
        word_slots = slots.take(words.indices.to_numpy())
        return concat_lists(
            self._lists, word_slots, np.searchsorted(word_offsets, text_offsets)
        )

    def _learn(self, words: pa.Array) -> None:
        self._words = pa.concat_arrays([self._words, words])
        self._lists = pa.concat_arrays([self._lists, self._compute(words)])
        pa.default_memory_pool().release_unused()


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Splits before a space or newline that follows non-whitespace, and before a comma or period that
    follows a-z.
    """
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (before > ord(" ")) & (
        (after == ord(" ")) | (after == ord("\n"))
    )
    is_boundary[1:-1] |= (before - ord("a") < 26) & (
        (after == ord(",")) | (after == ord("."))
    )
    # Characters with these lead bytes may be non-ASCII whitespace, so never split after them.
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero(data - 0xE1 < 3) + 3] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
