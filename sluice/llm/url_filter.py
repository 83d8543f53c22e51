"""URL allowlist and blocklist filtering, using Bloom filter cascades to avoid joins.

A rule's key is its host concatenated with its path. Each URL generates a few candidate keys, and
the cascade is exact (no false positives) over the set of all candidate keys.
"""

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import (
    ColumnOrName,
    evaluate_once,
    alias_columns,
    struct_of,
)
from sluice.llm.arrays import sizes_to_offsets
from sluice.llm.bloom import MAX_CASCADE_KEYS, BloomFilterCascade, build_cascade
from sluice.llm.corpus import null_to_empty, store
from sluice.operators.joins import lookup

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``; lowercase A-Z."""
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_keys: int = MAX_CASCADE_KEYS,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host, then by ``block``. Unmatched URLs get a null
    rule and the ``default`` verdict. With more than ``max_keys`` rules, a join is used instead of
    sending cascades to the executors.

    A null URL, or one without ``://``, has an empty host and path. Null ids and duplicate rows are
    classified normally, and other columns are ignored. A null rule path is treated as empty. Rules
    without a host or verdict, or with a non-empty path that does not start with ``/``, never match.
    URLs may have any length, and empty input produces an empty result.
    """
    listed = store(_build_rule_keys(rules), "url-rules")
    # Collects one row per (host label count, path length), regardless of the number of rules.
    shapes = listed.groupBy("n_labels", "path_length").count().collect()
    urls = pages.select(
        "page_id", *alias_columns(host=url_host("url"), path=url_path("url"))
    )
    keys = _candidate_keys(
        sorted((shape.n_labels, shape.path_length) for shape in shapes)
    )
    use_cascade = sum(shape["count"] for shape in shapes) <= max_keys
    classified = (_best_match_by_cascade if use_cascade else _best_match_by_join)(
        urls, keys, listed
    )
    is_blocked = F.col("best.is_blocked")
    verdict = F.when(is_blocked, "block").when(~is_blocked, "allow").otherwise(default)
    return classified.select(
        *urls.columns, *alias_columns(rule=F.col("best.key"), verdict=verdict)
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    host = F.translate("host", ascii_uppercase, ascii_lowercase)
    path = null_to_empty("path")
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return (
        rules.filter(is_valid & F.col("verdict").isin("allow", "block"))
        .groupBy(
            *alias_columns(
                key=F.concat(host, path),
                n_labels=F.size(F.split(host, r"\.")),
                path_length=F.length(path),
            )
        )
        .agg(F.bool_or(F.col("verdict") == "block").alias("is_blocked"))
    )


def _candidate_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build a URL's keys: host suffix plus path prefix for each (label count, path length) pair."""
    shape_array = F.from_json(
        F.lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )

    def build_key(shape: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(suffix, F.left("path", shape[1]))

    return F.array_distinct(F.transform(shape_array, build_key))


def _match_priority(key: Column, is_blocked: Column) -> Column:
    host_length = F.length(F.substring_index(key, "/", 1))
    return struct_of(
        length=F.length(key), host_length=host_length, key=key, is_blocked=is_blocked
    )


def _best_match_by_cascade(
    urls: DataFrame, keys: Column, listed: DataFrame
) -> DataFrame:
    rule_keys = listed.select("key")
    rule_cascade = build_cascade(rule_keys, urls.select(F.explode(keys).alias("key")))
    # Verdicts only matter for rule keys, so this cascade only needs to be exact over those.
    block_cascade = build_cascade(listed.filter("is_blocked").select("key"), rule_keys)
    urls = evaluate_once(urls, keys=keys)
    urls = evaluate_once(
        urls, verdicts=_lookup_blocked_flags(rule_cascade, block_cascade, "keys")
    )
    matches = F.zip_with(
        "keys",
        "verdicts",
        lambda key, verdict: F.when(verdict.isNotNull(), _match_priority(key, verdict)),
    )
    return evaluate_once(urls, best=F.array_max(matches))


def _lookup_blocked_flags(
    rule_cascade: BloomFilterCascade, block_cascade: BloomFilterCascade, keys: str
) -> Column:
    """Return a blocked flag for each key in an array, or null for keys without a rule."""

    @F.arrow_udf("array<boolean>")
    def lookup_flags(key_arrays: pa.Array) -> pa.Array:
        flat_keys = key_arrays.flatten()
        flags = pa.array(
            block_cascade.contains(flat_keys), mask=~rule_cascade.contains(flat_keys)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(key_arrays.value_lengths().to_numpy()), flags
        )

    return lookup_flags(keys)


def _best_match_by_join(urls: DataFrame, keys: Column, listed: DataFrame) -> DataFrame:
    candidates = (
        urls.select("host", "path").distinct().withColumn("key", F.explode(keys))
    )
    best = F.max(_match_priority(F.col("key"), F.col("is_blocked"))).alias("best")
    best_matches = (
        lookup(candidates, listed, ["key"], "inner").groupBy("host", "path").agg(best)
    )
    return lookup(urls, best_matches, ["host", "path"])
