"""Incremental token counting: update counts after edits without re-encoding the full text.

A byte-level BPE tokenizer first splits a text into pre-tokens, and no token crosses a pre-token
boundary. Each text has a segment tree of its pre-token sizes. An edit looks up the affected leaves,
re-encodes them with just enough context, and updates their ancestors' sums::

    counted = docs.withColumn("count", count_tokens("text", path))
    edited = counted.select(edit_and_recount("text", "count.tree", "edits", path).alias("now"))

Both are row-wise column functions that require no shuffle, so ids, extra columns, duplicate rows
and empty tables need no special handling.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.functions.columns import ColumnOrName
from sluice.llm.arrays import slice_by_size, byte_sizes, sizes_to_offsets
from sluice.llm.byte_bpe import WordCache, read_tokenizer
from sluice.llm.corpus import null_to_empty
from sluice.llm.sum_tree import CHARS, TOKENS, SumTree

# The pre-tokenizer regex has no lookbehind and reads at most this many characters past a pre-token.
_LOOKAHEAD = 2
_BATCH_BYTES = 4 << 20

_COUNT_RESULT_TYPE = pa.struct({"n_tokens": pa.int64(), "tree": pa.binary()})
_EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "tree": pa.binary(),
        "n_edits": pa.int64(),
        "n_reencoded": pa.int64(),
    }
)


def count_tokens(text: ColumnOrName, tokenizer_path: str) -> Column:
    """Return a struct of the text's ``n_tokens`` and the serialized ``tree`` to store with it.

    Null texts are treated as empty, and long texts are never truncated. A special token's string
    counts as a single token, as in the token store.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    @F.arrow_udf("n_tokens long, tree binary")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(tokenizer_json)
        cached_counter = WordCache(counter.each)
        for texts in batches:
            rows = []
            for chunk in slice_by_size(byte_sizes(texts), _BATCH_BYTES):
                sizes = cached_counter(texts[chunk])
                leaves = sizes.values.to_numpy().reshape(-1, 2)
                trees = map(
                    SumTree.of, np.split(leaves, sizes.offsets.to_numpy()[1:-1] // 2)
                )
                for text, tree in zip(texts[chunk].to_pylist(), trees):
                    rows.append(
                        (tree.total[TOKENS], _signature(text) + tree.to_bytes())
                    )
            yield pa.array(rows, _COUNT_RESULT_TYPE)

    return count_tokens_udf(null_to_empty(text))


def edit_and_recount(
    text: ColumnOrName, tree: ColumnOrName, edits: ColumnOrName, tokenizer_path: str
) -> Column:
    """Apply edits and return a struct of the updated ``text``, ``n_tokens`` and ``tree``.

    ``edits`` is an array of structs with ``start``, exclusive ``end`` and ``replacement``; offsets
    are code points in the input text. The result can be edited again, and also reports the number
    of edits applied (``n_edits``) and characters re-encoded (``n_reencoded``).

    A null text, array or replacement is treated as empty. Edits that are null, lack a bound, are
    out of range or overlap an earlier edit are skipped; insertions at the same position keep their
    order. A tree that is null or was built for a different text is rebuilt. The text is copied
    once, regardless of its length or the number of edits.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    @F.arrow_udf(
        "text string, n_tokens long, tree binary, n_edits long, n_reencoded long"
    )
    def edit_and_recount_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        counter = _TokenCounter(tokenizer_json)
        for columns in batches:
            rows = ([value.as_py() for value in row] for row in zip(*columns))
            yield pa.array(
                [_edit_document(*row, counter) for row in rows], _EDIT_RESULT_TYPE
            )

    return edit_and_recount_udf(null_to_empty(text), tree, edits)


class _TokenCounter:
    """Counts the characters and tokens in each pre-token, and tracks the characters encoded."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._encode = tokenizer.model.tokenize
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        special_pattern = (
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._cut_out_specials = re.compile(f"({special_pattern})").split
        self.lookahead = _LOOKAHEAD + max(map(len, added_tokens), default=0)
        self.n_chars = 0

    def __call__(self, text: str) -> np.ndarray:
        self.n_chars += len(text)
        return np.fromiter(self._sizes(text), np.int64).reshape(-1, 2)

    def each(self, words: pa.Array) -> pa.ListArray:
        sizes, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            sizes += self._sizes(word)
            offsets.append(len(sizes))
        return pa.ListArray.from_arrays(offsets, pa.array(sizes, pa.int32()))

    def _sizes(self, text: str) -> Iterator[int]:
        for i, part in enumerate(self._cut_out_specials(text)):
            if i % 2:
                yield from (len(part), 1)
                continue
            for pretoken, (start, end) in self._split(part):
                yield end - start
                yield len(self._encode(pretoken))


def _signature(text: str) -> bytes:
    """Return the hash that prefixes a serialized tree and identifies its source text."""
    return xxhash.xxh3_64_digest(text)


def _edit_document(
    text: str, tree_bytes: bytes | None, edits: list | None, counter: _TokenCounter
) -> tuple:
    n_chars_before = counter.n_chars
    if tree_bytes and tree_bytes.startswith(signature := _signature(text)):
        tree = SumTree.from_bytes(tree_bytes.removeprefix(signature))
    else:
        tree, tree_bytes = SumTree.of(counter(text)), None
    edits = _select_valid_edits(edits or [], len(text))
    text = _apply_edits(tree, text, edits, counter)
    if edits or not tree_bytes:
        tree_bytes = _signature(text) + tree.to_bytes()
    return (
        text,
        tree.total[TOKENS],
        tree_bytes,
        len(edits),
        counter.n_chars - n_chars_before,
    )


def _select_valid_edits(
    edits: list[dict | None], length: int
) -> list[tuple[int, int, str]]:
    bounded_edits = [
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    ]
    valid_edits, prev_end = [], 0
    for edit in sorted(bounded_edits, key=lambda edit: (edit["start"], edit["end"])):
        if prev_end <= edit["start"] <= edit["end"] <= length:
            valid_edits.append((edit["start"], edit["end"], edit["replacement"] or ""))
            prev_end = edit["end"]
    return valid_edits


def _apply_edits(
    tree: SumTree, text: str, edits: list[tuple[int, int, str]], counter: _TokenCounter
) -> str:
    """Return the edited text, copied only once, and update the tree in reverse edit order."""
    copy_starts = [0, *(end for _, end, _ in edits)]
    parts = [
        text[pos:start] + replacement
        for pos, (start, _, replacement) in zip(copy_starts, edits)
    ]
    edited = "".join([*parts, text[copy_starts[-1] :]])
    shift = len(edited) - len(text)

    def read_partially_edited(begin: int, stop: int) -> str:
        return text[begin:start] + edited[start + shift : stop + shift]

    for start, end, replacement in reversed(edits):
        length_delta = len(replacement) - (end - start)
        shift -= length_delta
        _update_tree(tree, read_partially_edited, start, end, length_delta, counter)
    return edited


def _update_tree(
    tree: SumTree,
    read_range: Callable[[int, int], str],
    start: int,
    end: int,
    length_delta: int,
    counter: _TokenCounter,
) -> None:
    """Update the tree for an edit that changed the length of ``start:end`` by ``length_delta``.

    ``read_range`` returns the edited text for any range around the edit. Encoding restarts at a
    leaf whose predecessors cannot be affected, and stops at the first pre-token boundary after the
    edit that the old text also had. The context is expanded until such a boundary is found.
    """
    first_leaf, begin = tree.find(max(start - counter.lookahead, 0))
    context = 2 * _LOOKAHEAD
    while True:
        last_leaf, _ = tree.find(end + context)
        old_bounds = (
            begin
            + np.cumsum(tree.leaves[first_leaf : last_leaf + 1, CHARS])
            + length_delta
        )
        read_end = int(old_bounds[-1]) + counter.lookahead
        pretokens = counter(read_range(begin, read_end))
        new_bounds = begin + sizes_to_offsets(pretokens[:, CHARS])
        common = np.flatnonzero(
            (old_bounds >= end + length_delta) & np.isin(old_bounds, new_bounds)
        )
        if len(common):
            n_pretokens = np.searchsorted(new_bounds, old_bounds[common[0]])
            tree.replace(
                first_leaf, first_leaf + int(common[0]) + 1, pretokens[:n_pretokens]
            )
            return
        context = 2 * (read_end - length_delta - end)
