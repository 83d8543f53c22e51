"""Main text extraction from web pages by removing site templates.

Every element subtree is hashed and the hashes are counted per host. Subtrees that recur on many of
a host's pages form its template. Recurrence cannot detect boilerplate unique to one page, such as
a reader's comment, and gives no signal for a host with a single page. Remaining blocks that the
markup labels as boilerplate are therefore removed as well.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sluice.functions.columns import alias_columns
from sluice.llm.arrays import Batches, rebatch
from sluice.llm.corpus import null_to_empty, store
from sluice.llm.page_outline import Block, Subtree, parse_outline
from sluice.llm.page_story import MainText, remove_boilerplate
from sluice.llm.url_filter import url_host
from sluice.operators.joins import lookup
from sluice.schemas import record

_BATCH_BYTES = 2 << 20
_PAGES_PER_BATCH = 256
_BLOCK_TYPE = pa.struct(
    zip(Block._fields, [pa.string(), pa.int8(), pa.bool_(), pa.bool_()])
)
_SUBTREE_TYPE = pa.struct(
    zip(Subtree._fields, [pa.int64(), *[pa.int32()] * 2, *[pa.int8()] * 2])
)
_OUTLINE_TYPE = pa.struct(
    {
        "blocks": pa.list_(_BLOCK_TYPE),
        "subtrees": pa.list_(_SUBTREE_TYPE),
        "content": pa.int64(),
    }
)
_MAIN_TEXT_TYPE = pa.struct(
    zip(MainText._fields, [pa.string(), pa.int64(), pa.int64()])
)


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count and fraction of a host's pages a subtree must appear on to be a template."""

    pages: int
    share: float

    def __str__(self) -> str:
        return f"(n_pages >= {self.pages} AND n_pages >= {self.share} * host_pages)"


@dataclass(frozen=True)
class TemplateThresholds:
    """Recurrence thresholds by the subtree's location on the page.

    Menus and ads outside the main content (``apart``) often rotate or belong to one section, so a
    low threshold is enough. Articles quote and copy each other, so the threshold that applies
    ``anywhere`` is higher. It is highest ``within_article``, where markup labels the text as content.
    """

    apart: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.004)
    anywhere: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.3)
    within_article: RecurrenceThreshold = RecurrenceThreshold(pages=8, share=0.8)


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    use_labels: bool = True,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, ``n_chars`` and removed block counts.

    The full ``html`` is parsed once. Entities are decoded, whitespace within a block is collapsed,
    and blocks are joined with newlines in page order. ``n_template_blocks`` counts blocks removed
    for recurring, and ``n_markup_blocks`` counts additional blocks removed based on markup. If
    ``use_labels`` is false, only recurrence is used.

    Null HTML gives empty text. Duplicate rows are preserved in the result, but a host's pages are
    deduplicated by URL and by content before counting, so recrawls and copies of an article do not
    make it a template. Pages without a host have no template. Ids may be null, and other columns
    are ignored. Pages may have any length, and empty input gives an empty result.
    """
    sources = pages.select(
        "page_id",
        "url",
        *alias_columns(host=url_host("url"), html=null_to_empty("html")),
    )
    schema = record(sources.drop("html").schema, from_arrow_type(_OUTLINE_TYPE))
    outlines = sources.mapInArrow(partial(_parse_pages, use_labels=use_labels), schema)
    outlines = store(outlines, "page-outlines")
    # Materialize templates so their size is known; text is shuffled only if they can't be broadcast.
    templates = store(_find_templates(outlines, thresholds), "site-templates")

    page_template_exprs = (
        f"nvl(array_intersect(subtrees.hash, {tier}), array()) AS {tier}"
        for tier in vars(thresholds)
    )
    with_templates = lookup(outlines, templates, ["host"])
    with_templates = with_templates.selectExpr(
        "page_id", "url", "blocks", "subtrees", *page_template_exprs
    )
    schema = record(with_templates.schema[:2], from_arrow_type(_MAIN_TEXT_TYPE))
    return with_templates.mapInArrow(
        partial(_extract_text_batches, use_labels=use_labels), schema
    ).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        *MainText._fields[1:],
    )


def _parse_pages(batches: Batches, use_labels: bool) -> Batches:
    def parse_and_hash(html: str) -> tuple:
        outline = parse_outline(html, use_labels)
        return *outline, xxhash.xxh3_64_intdigest(
            remove_boilerplate(*outline, use_labels).text
        ) - (1 << 63)

    for batch in rebatch(batches, "html", _BATCH_BYTES):
        parsed = pa.array(map(parse_and_hash, batch["html"].to_pylist()), _OUTLINE_TYPE)
        yield _append_struct_fields(batch.drop_columns("html"), parsed)


def _extract_text_batches(batches: Batches, use_labels: bool) -> Batches:
    chunk_size = _PAGES_PER_BATCH
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        pages = zip(
            _to_named_tuples(chunk["blocks"], Block),
            _to_named_tuples(chunk["subtrees"], Subtree),
        )
        templates = chunk.select(chunk.schema.names[4:]).to_pylist()
        texts = [
            remove_boilerplate(*page, use_labels, **hashes_by_tier)
            for page, hashes_by_tier in zip(pages, templates)
        ]
        yield _append_struct_fields(
            chunk.select(["page_id", "url"]), pa.array(texts, _MAIN_TEXT_TYPE)
        )


def _to_named_tuples(lists: pa.ListArray, tuple_type: type) -> list[list[tuple]]:
    items = list(
        map(
            tuple_type,
            *(field.to_numpy(False).tolist() for field in lists.flatten().flatten()),
        )
    )
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return [items[start:stop] for start, stop in zip(offsets, offsets[1:])]


def _append_struct_fields(
    batch: pa.RecordBatch, structs: pa.StructArray
) -> pa.RecordBatch:
    return pa.record_batch(
        batch.columns + structs.flatten(), batch.schema.names + structs.type.names
    )


def _find_templates(outlines: DataFrame, thresholds: TemplateThresholds) -> DataFrame:
    """Return each host's recurring subtree hashes, as one array per threshold.

    An array's length is at most the mean number of subtrees per page divided by ``share``.
    """
    tiers = vars(thresholds)
    distinct_pages = (
        outlines.where("host != ''")
        .groupBy("host", F.xxhash64(F.substring_index("url", "#", 1)))
        .agg(F.expr("min((content, array_distinct(subtrees.hash) AS hashes)) AS crawl"))
        .groupBy("host", "crawl.content")
        .agg(F.min("crawl.hashes").alias("hashes"))
    )
    host_page_counts = distinct_pages.groupBy("host").agg(
        F.count("hashes").alias("host_pages")
    )
    hash_counts = (
        distinct_pages.select("host", F.explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= min(tier.pages for tier in tiers.values()))
    )
    is_recurring = " OR ".join(map(str, tiers.values()))
    recurring = lookup(hash_counts, host_page_counts, ["host"], "inner").where(
        is_recurring
    )
    agg_exprs = (
        f"collect_list(hash) FILTER (WHERE {tier}) AS {name}"
        for name, tier in tiers.items()
    )
    return recurring.groupBy("host").agg(*map(F.expr, agg_exprs))
