"""A segment tree of character and token counts over a text's pre-tokens."""

import numpy as np

CHARS, TOKENS = 0, 1
_FAN_OUT = 16
_SIZE_BYTES = 4


class SumTree:
    """A tree of ``(characters, tokens)`` counts, stored by level. Each node sums up to 16 children.

    Each leaf initially holds one pre-token. The shape is fixed, so after edits a leaf may hold zero
    or several.
    """

    def __init__(self, levels: list[np.ndarray]):
        self._levels = levels

    @classmethod
    def of(cls, leaves: np.ndarray) -> "SumTree":
        """Build a tree from the given leaves. Empty input gives a tree with one empty leaf."""
        levels = [
            leaves.astype(np.int64) if len(leaves) else np.zeros((1, 2), np.int64)
        ]
        while len(levels[-1]) > 1:
            levels.append(_build_parent_level(levels[-1]))
        return cls(levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SumTree":
        """Deserialize a tree written by ``to_bytes``."""
        n_nodes = int.from_bytes(data[:_SIZE_BYTES], "little")
        offset = _SIZE_BYTES
        levels = []
        while offset < len(data):
            level = np.frombuffer(data, f"<u{data[offset]}", 2 * n_nodes, offset + 1)
            levels.append(level.reshape(-1, 2).astype(np.int64))
            n_nodes = -(-n_nodes // _FAN_OUT)
            offset = offset + 1 + level.nbytes
        return cls(levels)

    def to_bytes(self) -> bytes:
        """Serialize the tree as the leaf count followed by each level.

        Each level uses the smallest unsigned integer type that fits, prefixed by its byte width.
        """
        parts = [len(self).to_bytes(_SIZE_BYTES, "little")]
        for level in self._levels:
            byte_width = np.min_scalar_type(level.max()).itemsize
            parts += [bytes([byte_width]), level.astype(f"<u{byte_width}").tobytes()]
        return b"".join(parts)

    def __len__(self) -> int:
        return len(self._levels[0])

    @property
    def leaves(self) -> np.ndarray:
        """The character and token counts of each leaf."""
        return self._levels[0]

    @property
    def total(self) -> np.ndarray:
        """The character and token counts of the whole text."""
        return self._levels[-1][0]

    def find(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``.

        Positions past the end of the text resolve to the last leaf.
        """
        node = start = 0
        for level in reversed(self._levels[:-1]):
            char_counts = level[node * _FAN_OUT : (node + 1) * _FAN_OUT, CHARS]
            child = int(
                np.searchsorted(np.cumsum(char_counts[:-1]), position - start, "right")
            )
            node = node * _FAN_OUT + child
            start = start + int(char_counts[:child].sum())
        return node, start

    def replace(self, start: int, stop: int, pretokens: np.ndarray) -> None:
        """Replace a range of leaves with evenly distributed pre-tokens, updating only its ancestors."""
        new_leaves = np.zeros((stop - start, 2), np.int64)
        if len(pretokens):
            np.add.at(
                new_leaves,
                np.arange(len(pretokens)) * len(new_leaves) // len(pretokens),
                pretokens,
            )
        self.leaves[start:stop] = new_leaves
        for child_level, parent_level in zip(self._levels, self._levels[1:]):
            start = start // _FAN_OUT
            stop = -(-stop // _FAN_OUT)
            parent_level[start:stop] = _build_parent_level(
                child_level[start * _FAN_OUT : stop * _FAN_OUT]
            )


def _build_parent_level(level: np.ndarray) -> np.ndarray:
    return np.add.reduceat(level, np.arange(0, len(level), _FAN_OUT))
