"""Persistent cache of a corpus's segment trees, to avoid re-encoding full texts across runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    with_optimizer_barrier,
)
from sluice.llm.corpus import LOW_DISK_SPARK_CONF, null_to_empty, store
from sluice.llm.token_counts import count_tokens, edit_and_recount
from sluice.operators.joins import lookup, sparse_lookup
from sluice.schemas import BINARY, LONG, record
from sluice.session import settings
from sluice.storage.incremental import AppendTable, next_batch_id

_TREES = record(text_hash=BINARY, n_tokens=LONG, tree=BINARY)


class TreeStore:
    """Stores the segment trees for one tokenizer in a directory, keyed by text hash.

    Because trees are content-addressed, they cannot go stale, and ids may be null or non-unique.
    Duplicate rows are preserved in the results. Null texts are treated as empty, texts may have any
    length, and other columns are ignored. Trees are appended in batches, and incomplete batches
    are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer_path: str):
        self._trees = AppendTable(spark, str(folder), _TREES)
        self._tokenizer = tokenizer_path

    def count(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``text_hash`` and ``n_tokens``, encoding only new texts."""
        texts = uncached = docs.select("doc_id", "text", _text_hash("text"))
        if self._trees.batches():
            new_hashes = texts.select("text_hash").subtract(
                self._trees.read().select("text_hash")
            )
            uncached = sparse_lookup(
                texts, store(new_hashes, "unknown-texts"), ["text_hash"], "left_semi"
            )
        counted = evaluate_once(uncached, count=count_tokens("text", self._tokenizer))
        self._add(counted.select("text_hash", "count.*"))
        return lookup(
            texts.drop("text"),
            self._trees.read().drop("tree").distinct(),
            ["text_hash"],
        )

    def edit(self, docs: DataFrame, edits: ColumnOrName) -> DataFrame:
        """Apply ``edit_and_recount`` to the rows that have edits and persist the new trees.

        Returns each such row's ``doc_id``, original ``text_hash``, updated ``text`` and
        ``n_tokens``, ``n_edits`` and ``n_reencoded``. Other rows and trees are not shuffled.
        """
        to_edit = with_optimizer_barrier(
            docs.select("doc_id", "text", as_column(edits).alias("edits")), ["edits"]
        )
        to_edit = store(
            to_edit.filter("size(edits) > 0").select("*", _text_hash("text")), "edits"
        )
        text_hashes = store(to_edit.select("text_hash").distinct(), "edited-texts")
        trees = sparse_lookup(
            self._trees.read(), text_hashes, ["text_hash"], "left_semi"
        )
        to_edit = lookup(
            to_edit, trees.dropDuplicates(["text_hash"]).drop("n_tokens"), ["text_hash"]
        )
        edited = evaluate_once(
            to_edit, now=edit_and_recount("text", "tree", "edits", self._tokenizer)
        )
        edited = store(edited.select("doc_id", "text_hash", "now.*"), "edited")
        new_trees = edited.select(
            _text_hash("text"), "n_tokens", "tree"
        ).dropDuplicates(["text_hash"])
        self._add(
            new_trees.join(
                self._trees.read().select("text_hash").distinct(), "text_hash", "anti"
            )
        )
        return edited.drop("tree")

    def _add(self, trees: DataFrame) -> None:
        with settings(trees.sparkSession, LOW_DISK_SPARK_CONF):
            self._trees.append(next_batch_id(self._trees), trees)


def _text_hash(text: str) -> Column:
    return F.unhex(F.md5(null_to_empty(text))).alias("text_hash")
