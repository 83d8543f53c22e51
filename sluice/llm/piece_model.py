"""A SentencePiece model represented as a table of pieces with additive path costs.

In a unigram model, a piece's cost is its negative log probability. A BPE model has no scalar cost:
it repeatedly applies the best-ranked available merge. However, each piece is produced by a fixed
set of merges, and the greedy result is the segmentation whose merge list, sorted by rank and
position, is lexicographically smallest. Using that list as the cost makes the lowest-cost path
match the output of the ``sentencepiece`` library exactly.

A path is encoded as one array of longs (``trail``): the cost, followed by one entry per piece.
Comparing two encoded paths as arrays therefore compares their costs.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
MAX_PIECES = 1 << 20

# A merge entry packs its rank, end position and length. A piece entry packs its end position and
# id, and sorts after all merge entries.
RANK_SHIFT, END_SHIFT = 40, 21
PIECE_ENTRY = 1 << 62
# Unigram costs are fixed-point numbers. SentencePiece scores an out-of-vocabulary character as the
# highest piece cost plus this penalty.
_COST_UNIT, _UNKNOWN_PENALTY = 1 << 28, 10


@dataclass(frozen=True)
class PieceTable:
    """Lookup table from each matchable ``piece`` to its encoded single-piece path (``trail``)."""

    rows: pa.Table
    unknown_trail: list[int]
    is_bpe: bool


@dataclass(frozen=True)
class PieceModel:
    """A model's piece table and the decoded bytes for each token id.

    The model's three-byte space marker is represented as a plain space throughout.
    """

    serialized: bytes
    pieces: PieceTable
    first_byte_id: int
    surfaces: pa.Array

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE or unigram model. Byte fallback is required so any text can be encoded."""
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        first_byte_id = processor.piece_to_id("<0x00>")
        if not processor.is_byte(first_byte_id) or len(processor) > MAX_PIECES:
            raise ValueError(
                f"{path} must have byte fallback and at most {MAX_PIECES} pieces"
            )

        all_ids = list(range(len(processor)))
        texts = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        predicates = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        is_special = np.any([predicate(all_ids) for predicate in predicates], axis=0)
        ids = np.flatnonzero(~is_special).tolist()
        scored_ids = zip(ids, processor.get_score(ids))
        pieces = build_piece_table({texts[i]: (i, score) for i, score in scored_ids})

        surfaces = [text.encode() for text in texts]
        for i in np.flatnonzero(is_special).tolist():
            is_byte = processor.is_byte(i)
            surfaces[i] = (
                bytes([i - first_byte_id])
                if is_byte
                else processor.decode([i]).encode()
            )
        return cls(serialized, pieces, first_byte_id, pa.array(surfaces, pa.binary()))

    def inner_pairs(self) -> np.ndarray:
        """Return a mask of byte pairs a piece may contain, indexed by ``256 * first + second``."""
        is_inner = np.zeros((256, 256), bool)
        is_inner[:, 0x80:0xC0] = True
        texts = self.pieces.rows["piece"].to_pylist()
        for pair in {pair for text in texts for pair in pairwise(text.encode())}:
            is_inner[pair] = True
        return is_inner.ravel()


def build_piece_table(vocabulary: dict[str, tuple[int, float]]) -> PieceTable:
    """Build the table from each piece's id and score. All-integer scores are BPE merge ranks."""
    scores = {piece: score for piece, (_, score) in vocabulary.items()}
    is_bpe = all(float(score).is_integer() for score in scores.values())
    if is_bpe:
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1])
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        costs, unknown_cost = {
            piece: _find_bpe_merges(piece, ranks) for piece in scores
        }, []
    else:
        costs = {piece: [round(-score * _COST_UNIT)] for piece, score in scores.items()}
        unknown_cost = [max(costs.values())[0] + _UNKNOWN_PENALTY * _COST_UNIT]
    paths = {
        piece: [*cost, PIECE_ENTRY | len(piece) << END_SHIFT | vocabulary[piece][0]]
        for piece, cost in costs.items()
        if cost is not None
    }
    rows = pa.table({"piece": list(paths), "trail": list(paths.values())})
    return PieceTable(
        rows, [*unknown_cost, PIECE_ENTRY | 1 << END_SHIFT | MAX_PIECES], is_bpe
    )


def _find_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the merges that build a piece from its characters, or None if it is unreachable."""
    symbols, merges = list(piece), []
    while len(symbols) > 1:
        pairs = [left + right for left, right in pairwise(symbols)]
        candidates = [
            (ranks[text], index) for index, text in enumerate(pairs) if text in ranks
        ]
        if not candidates:
            return None
        rank, index = min(candidates)
        symbols[index : index + 2] = [pairs[index]]
        end = list(accumulate(map(len, symbols)))[index]
        merges.append(rank << RANK_SHIFT | end << END_SHIFT | len(pairs[index]))
    if merges != sorted(merges):
        raise ValueError(f"The piece {piece!r} outranks one of its own parts")
    return merges
