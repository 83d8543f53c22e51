"""Segment words into pieces with joins and a Viterbi fold, using only built-in Spark functions."""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import evaluate_once, let, struct_of
from sluice.llm.piece_model import END_SHIFT, MAX_PIECES, PIECE_ENTRY, PieceTable


def segment_words(
    words: DataFrame, pieces: PieceTable, first_byte_id: int
) -> DataFrame:
    """Return the token ``ids`` on the lowest-cost path for each distinct, non-empty ``word``.

    All substrings up to the maximum piece length are joined to the piece table. Matches form the
    edges of the word's lattice, and an unmatched character falls back to its UTF-8 bytes. No
    shuffle is needed if ``words`` is already partitioned by word.
    """
    if len(pieces.rows) > MAX_PIECES:
        raise ValueError(f"At most {MAX_PIECES} pieces can be sent to every executor")
    max_piece_len = pc.max(pc.utf8_length(pieces.rows["piece"])).as_py()
    # Generate edges ordered by word, end and size, so both downstream sorts take a single pass.
    substrings = (
        words.filter("word != ''")
        .sortWithinPartitions("word")
        .selectExpr("word", "explode(sequence(1, length(word))) AS end")
        .selectExpr("*", f"explode(sequence(1, least(end, {max_piece_len}))) AS size")
        .selectExpr("*", "substr(word, end - size + 1, size) AS piece")
    )
    pieces_df = F.broadcast(words.sparkSession.createDataFrame(pieces.rows))
    edges = substrings.join(pieces_df, "piece", "left").filter(
        "trail IS NOT NULL OR size = 1"
    )
    edges = edges.withColumn("trail", F.coalesce("trail", F.lit(pieces.unknown_trail)))
    start = F.col("end") - F.col("size")
    path = _shift_path(start, pieces.is_bpe, max_piece_len)
    # Build edges outside the aggregate and the fold, which are interpreted, so that codegen applies.
    edge = F.struct("end", "size", start.alias("start"), path.alias("trail"))
    lattices = (
        evaluate_once(edges, edge=edge)
        .groupBy("word")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )
    ids = let(
        _viterbi(pieces.is_bpe),
        lambda best_path: _path_to_ids(best_path, first_byte_id),
    )
    return lattices.select("word", ids.alias("ids"))


def _shift_path(start: Column, is_bpe: bool, max_piece_len: int) -> Column:
    """Make the positions in a piece's encoded path (``trail``) relative to the start of the word."""
    path = F.col("trail")
    shift = F.shiftleft(start.cast("long"), END_SHIFT)
    if not is_bpe:
        return F.array(path[0], path[1] + shift)
    return F.slice(
        F.array(*(F.get(path, i) + shift for i in range(max_piece_len))),
        1,
        F.col("size"),
    )


def _viterbi(is_bpe: bool) -> Column:
    """Fold over the edges by end position, tracking the lowest-cost path to each position."""

    def extend_path(path: Column, edge: Column, has_merges: bool) -> Column:
        if not is_bpe:
            cost = path[0] + edge["trail"][0]
            piece = edge["trail"][1]
            return F.concat(
                F.array(cost), F.slice(path, 2, F.size(path)), F.array(piece)
            )
        extended = F.concat(path, edge["trail"])
        return F.sort_array(extended) if has_merges else extended

    def relax_edge(state: Column, edge: Column) -> Column:
        settled, best = state["settled"], state["best"]
        # The single-character edge sorts first at each end position and finalizes the previous one.
        advanced = struct_of(
            settled=F.array_append(settled, best), best=extend_path(best, edge, False)
        )
        candidate = extend_path(settled[edge["start"]], edge, True)
        relaxed = struct_of(settled=settled, best=F.least(best, candidate))
        return F.when(edge["size"] == 1, advanced).otherwise(relaxed)

    initial_path = F.array(F.lit(0).cast("long"))
    initial_state = struct_of(
        settled=F.array_repeat(initial_path, 0), best=initial_path
    )
    return F.aggregate("edges", initial_state, relax_edge, lambda state: state["best"])


def _path_to_ids(path: Column, first_byte_id: int) -> Column:
    def extract_id(entry: Column) -> Column:
        return entry.bitwiseAND((1 << END_SHIFT) - 1).cast("int")

    def entry_to_ids(entry: Column) -> Column:
        position = F.shiftright(entry - PIECE_ENTRY, END_SHIFT).cast("int")
        octets = F.regexp_extract_all(
            F.hex(F.substr("word", position, F.lit(1))), F.lit(".."), 0
        )
        ids = F.transform(
            octets, lambda octet: F.conv(octet, 16, 10).cast("int") + first_byte_id
        )
        return F.when(extract_id(entry) == MAX_PIECES, ids).otherwise(
            F.array(extract_id(entry))
        )

    def apply_byte_fallback(ids: Column) -> Column:
        all_known = F.array_max(ids) < MAX_PIECES
        return F.when(all_known, ids).otherwise(
            F.flatten(F.transform(entries, entry_to_ids))
        )

    entries = F.filter(path, lambda entry: entry >= PIECE_ENTRY)
    return let(F.transform(entries, extract_id), apply_byte_fallback)
