"""Read and validate ZIP archives that each contain one CSV file.

Python only decompresses and parses records, since quoted fields may span lines. Header mapping,
null handling, casting and archive validation are Spark expressions and aggregates.

Records are passed to Spark in chunks, one per row, so a single-chunk archive is validated within
its row. A larger archive is decompressed by one task, because a compressed member is not
splittable. That task only splits the text into chunks; other tasks parse and cast them.
"""

import codecs
import csv
import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sluice.functions.casts import strict_cast
from sluice.functions.columns import (
    any_of,
    evaluate_once,
    first_matching_label,
    alias_columns,
    struct_of,
)
from sluice.operators.expansion import SizedRows
from sluice.operators.joins import lookup, union_all
from sluice.schemas import BINARY, LONG, STRING, record
from sluice.sources.archives import (
    REFUSED,
    ROUTED_SCHEMA,
    SPLIT,
    part_row,
    route_split_archives,
    unpack_archives,
    unpack_parts,
    build_archive_row,
    with_sha1_hash,
    with_lineage,
)
from sluice.sources.zip_parts import (
    CORRUPT_ZIP_ERRORS,
    NOT_ZIP_NAME,
    UNREADABLE_ZIP,
    Archive,
    ArchiveRejectedError,
)
from sluice.storage.csv_chunks import Chunk, cut_chunks
from sluice.storage.routing import ACCEPTED, Routes
from sluice.storage.scratch import materialize

# Raw field values that are read as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "None", "NULL", "null")

# Archive rejection reasons in priority order. The first one that applies is reported.
REJECT_REASONS = (
    NOT_ZIP_NAME,
    UNREADABLE_ZIP,
    "no_csv",
    "multiple_csv",
    "unreadable_csv",
    "missing_column",
    "no_rows",
    "extra_fields",
    "bad_value",
)

# Chunk size in characters.
CHUNK_CHARS = 4 << 20

_CHUNK_SCHEMA = record(
    archive_problem=STRING,
    header=ArrayType(STRING),
    records_before=LONG,
    records=ArrayType(ArrayType(STRING)),
)
_ROUTED_CHUNK_SCHEMA = record(_CHUNK_SCHEMA, ROUTED_SCHEMA)


@dataclass(frozen=True)
class CsvRules:
    """Parsing and validation rules for a CSV source.

    Attributes:
        schema: Expected columns and their types, matched by header name.
        required: Columns that must not be null.
        null_tokens: Raw field values that are read as null, quoted or not.
        date_formats: Accepted date formats, built from ``yyyy``, ``M`` or ``MM``, ``d`` or ``dd``.
        fallback_encoding: Encoding for files that are not UTF-8. If unset, they are rejected.
        fallback_delimiters: Member suffixes to try when a ZIP has no CSV, mapped to delimiters.
        accept_bare_csv: Whether to accept an unzipped ``*.csv`` file.
        ignore_header_case: Whether header matching is case-insensitive.
        header_aliases: Mapping from alternative header names to column names.
    """

    schema: StructType
    required: tuple[str, ...] = ()
    null_tokens: tuple[str, ...] = NULL_TOKENS
    date_formats: tuple[str, ...] = ("yyyy-M-d",)
    fallback_encoding: str | None = None
    fallback_delimiters: Mapping[str, str] = field(default_factory=dict)
    accept_bare_csv: bool = False
    ignore_header_case: bool = False
    header_aliases: Mapping[str, str] = field(default_factory=dict)


def route_csv(
    archives: DataFrame,
    rules: CsvRules,
    kept: Sequence[str],
    ingested_at: datetime | None = None,
    beside: str | None = None,
) -> Routes:
    """Store the ``kept`` columns of valid archives' records and quarantine ``REFUSED`` archives.

    Each record has its typed columns, ``row_ordinal``, lineage and the archive-level columns. One
    invalid record rejects the whole archive. The archives are scanned once.
    """
    ingested_at = ingested_at or datetime.now(UTC)

    def validate_parts(parts: DataFrame) -> DataFrame:
        parts = parts.drop("row_ordinal", *rules.schema.names)
        chunks = unpack_parts(parts, _parse_chunk_for_routing, _ROUTED_CHUNK_SCHEMA)
        return with_lineage(_validate_chunks(chunks, rules), ingested_at)

    primary_reason = F.min_by(
        "reason", F.array_position(F.lit(list(REJECT_REASONS)), F.col("reason"))
    )
    validated = with_lineage(
        check_archive_contract(with_sha1_hash(archives), rules), ingested_at
    )
    return route_split_archives(
        Routes(validated, kept, beside), validate_parts, {"reason": primary_reason}
    )


def check_archive_contract(archives: DataFrame, rules: CsvRules) -> DataFrame:
    """Validate archives against ``rules`` and return rows with the ``ROUTED_SCHEMA`` columns.

    A valid archive yields its records, a rejected one a single row, and a large one its parts.
    """
    chunks = unpack_archives(
        archives, partial(_unpack_for_routing, rules, CHUNK_CHARS), _ROUTED_CHUNK_SCHEMA
    )
    return _validate_chunks(chunks, rules)


def read_zipped_csv(archives: DataFrame, rules: CsvRules) -> DataFrame:
    """Return one row per CSV record, or a placeholder row for an archive with no records.

    In addition to the archive-level columns, each row has the ``header``, its ``row_ordinal``,
    every column both typed and as ``<name>_text``, and its chunk's highest-priority ``problem``.
    """
    chunk_cols = (
        "archive_problem",
        "header",
        "records_before",
        "texts",
        "values",
        "problem",
    )
    chunks = summarize_chunks(
        archives, rules, {name: F.col(name) for name in chunk_cols}
    )
    rows = _explode_records(chunks, F.arrays_zip("texts", "values"))
    text_exprs = (f"record.texts.{name} AS {name}_text" for name in rules.schema.names)
    return rows.selectExpr("*", "record.values.*", *text_exprs).drop("record")


def summarize_chunks(
    archives: DataFrame, rules: CsvRules, summary_exprs: Mapping[str, Column]
) -> DataFrame:
    """Materialize one row per chunk, with the archive-level columns and ``summary_exprs``.

    The expressions are evaluated on the output of ``enforce_types``. A small archive is summarized
    by the task that decompresses it, so its records are never written. The chunks of a large one
    are distributed across other tasks. The archives are scanned once.
    """
    archive_cols = archives.drop("content", "location").columns

    def materialize_summaries(chunks: DataFrame, *extra_cols: str) -> DataFrame:
        summaries = enforce_types(chunks, rules).select(
            *archive_cols, *alias_columns(**summary_exprs), *extra_cols
        )
        return materialize(summaries, "chunk-summaries", has_wide_rows=True)

    unpack = partial(_unpack_chunk_or_parts, rules, CHUNK_CHARS)
    first_pass = materialize_summaries(
        unpack_archives(archives, unpack, record(_CHUNK_SCHEMA, part=BINARY)), "part"
    )
    parts = first_pass.filter(F.isnotnull("part")).select(*archive_cols, "part")
    second_pass = (
        []
        if parts.isEmpty()
        else [
            materialize_summaries(
                unpack_parts(parts, _parse_chunk_for_routing, _CHUNK_SCHEMA)
            )
        ]
    )
    return union_all([first_pass.filter(F.isnull("part")).drop("part"), *second_pass])


def enforce_types(chunks: DataFrame, rules: CsvRules) -> DataFrame:
    """Replace each chunk's ``records`` with raw ``texts``, typed ``values`` and a ``problem``.

    Fields are mapped to columns by header name, and null tokens become null. Casts are strict: a
    field that fails to cast keeps its raw text and gets a null value.
    """
    column_names = rules.schema.names

    def map_fields(fields: Column) -> Column:
        texts = {
            name: F.try_element_at(fields, F.col(f"{name}_at")) for name in column_names
        }
        return struct_of(
            **{n: F.when(~t.isin(*rules.null_tokens), t) for n, t in texts.items()}
        )

    def cast_fields(texts: Column) -> Column:
        cast = partial(strict_cast, date_formats=rules.date_formats)
        return struct_of(
            **{c.name: cast(texts[c.name], c.dataType) for c in rules.schema}
        )

    def has_violation(texts: Column, values: Column) -> Column:
        violations = (
            _violation_reason(texts[n], values[n], n in rules.required)
            for n in column_names
        )
        return F.coalesce(*violations).isNotNull()

    positions = {f"{name}_at": _header_position(name) for name in column_names}
    with_positions = evaluate_once(
        chunks.withColumn("header", _canonical_header(rules)), **positions
    )
    structural_problem = first_matching_label(
        {
            "missing_column": any_of(map(F.isnull, positions)),
            "no_rows": F.size("records") == 0,
            "extra_fields": F.exists(
                "records", lambda fields: F.size(fields) > F.size("header")
            ),
        }
    )
    mapped = evaluate_once(
        with_positions,
        texts=F.transform("records", map_fields),
        problem=F.coalesce(
            "archive_problem", F.when(F.isnotnull("records"), structural_problem)
        ),
    )
    typed = evaluate_once(
        mapped.drop("records", *positions), values=F.transform("texts", cast_fields)
    )
    has_bad_value = F.array_contains(F.zip_with("texts", "values", has_violation), True)
    return evaluate_once(
        typed, problem=F.coalesce("problem", F.when(has_bad_value, "bad_value"))
    )


def find_type_violations(archives: DataFrame, rules: CsvRules) -> DataFrame:
    """Return every invalid field in archives whose only rejection reason is ``bad_value``."""

    def find_record_violations(texts: Column, offset: Column) -> Column:
        values = F.col("values")[offset]
        checks = (
            struct_of(
                row_ordinal=F.col("records_before") + offset + 1,
                column_name=F.lit(name),
                problem=_violation_reason(
                    texts[name], values[name], name in rules.required
                ),
                raw_value=texts[name],
            )
            for name in rules.schema.names
        )
        return F.filter(F.array(*checks), lambda check: check["problem"].isNotNull())

    has_bad_value = F.col("problem") == "bad_value"
    invalid_fields = F.when(
        has_bad_value, F.flatten(F.transform("texts", find_record_violations))
    )
    chunks = summarize_chunks(
        archives, rules, {"problem": F.col("problem"), "fields": invalid_fields}
    )
    malformed_archives = chunks.filter(~has_bad_value).select("archive_path").distinct()
    violations = chunks.select("archive_path", F.inline("fields"))
    return lookup(violations, malformed_archives, ["archive_path"], "left_anti")


def check_schema_drift(archives: DataFrame, rules: CsvRules) -> DataFrame:
    """Report the added, missing and retyped columns of every archive with one readable CSV."""
    column_names = rules.schema.names
    counts = {
        f"{name}_{state}": F.size(F.array_compact(F.col(column)[name]))
        for name in column_names
        for state, column in (("filled", "texts"), ("typed", "values"))
    }
    metadata_cols = {name: F.col(name) for name in ("header", "archive_problem")}
    chunks = summarize_chunks(archives, rules, metadata_cols | counts)
    profiles = chunks.groupBy("archive_path", "header").agg(
        F.count("archive_problem").alias("unreadable"),
        *(F.sum(n).alias(n) for n in counts),
    )

    def build_drift(
        name: Column, drift_type: Column, invalid_count: Column, non_null_count: Column
    ) -> Column:
        return struct_of(
            column_name=name,
            drift=drift_type,
            bad_values=invalid_count,
            filled_values=non_null_count,
        )

    def check_expected_column(name: str) -> Column:
        non_null_count = F.col(f"{name}_filled")
        invalid_count = non_null_count - F.col(f"{name}_typed")
        drift_type = first_matching_label(
            {"missing": ~F.array_contains("header", name), "retyped": invalid_count > 0}
        )
        return build_drift(
            F.lit(name),
            drift_type,
            F.when(invalid_count > 0, invalid_count),
            F.when(invalid_count > 0, non_null_count),
        )

    null_long = F.lit(None).cast("long")
    added = F.transform(
        F.array_except("header", F.lit(column_names)),
        lambda name: build_drift(name, F.lit("added"), null_long, null_long),
    )
    drifts = F.concat(F.array(*map(check_expected_column, column_names)), added)
    readable = profiles.filter(F.col("unreadable") == 0)
    return readable.select("archive_path", F.inline(drifts)).filter(
        F.col("drift").isNotNull()
    )


def _validate_chunks(chunks: DataFrame, rules: CsvRules) -> DataFrame:
    """Explode valid chunks into records, and emit one row with a ``reason`` per invalid chunk."""
    is_valid = (F.col("outcome") == ACCEPTED) & F.isnull("problem")
    is_invalid = (F.col("outcome") == ACCEPTED) & ~is_valid
    validated = enforce_types(chunks, rules).withColumns(
        {
            "outcome": F.when(is_invalid, REFUSED).otherwise(F.col("outcome")),
            "reason": F.col("problem"),
            "content": F.when(~is_valid, F.col("content")),
            "values": F.when(is_valid, F.col("values")),
        }
    )
    rows = _explode_records(
        validated.drop("archive_problem", "header", "problem"), F.col("values")
    )
    return rows.select("*", "record.*").drop("record")


def _explode_records(chunks: DataFrame, records: Column) -> DataFrame:
    rows = chunks.select("*", F.posexplode_outer(records).alias("offset", "record"))
    ordinal = alias_columns(row_ordinal=F.col("records_before") + F.col("offset") + 1)
    return rows.select("*", *ordinal).drop(
        "records_before", "offset", "texts", "values"
    )


def _violation_reason(text: Column, value: Column, is_required: bool) -> Column:
    reason = F.when(text.isNotNull() & value.isNull(), "wrong_type")
    return reason.when(text.isNull(), "null_required") if is_required else reason


def _header_position(name: str) -> Column:
    return F.nullifzero(F.array_position("header", name)).cast("int")


def _canonical_header(rules: CsvRules) -> Column:
    """Normalize accepted header aliases and case variants to their schema column names."""
    if not rules.ignore_header_case and not rules.header_aliases:
        return F.col("header")
    header_to_column = {name: name for name in rules.schema.names} | dict(
        rules.header_aliases
    )
    lookup_keys = [
        name.lower() if rules.ignore_header_case else name for name in header_to_column
    ]
    lookup_map = F.map_from_arrays(
        F.lit(lookup_keys), F.lit(list(header_to_column.values()))
    )

    def normalize_name(name: Column) -> Column:
        lookup_key = F.lower(name) if rules.ignore_header_case else name
        return F.coalesce(F.try_element_at(lookup_map, lookup_key), name)

    return F.transform("header", normalize_name)


def _unpack_for_routing(rules: CsvRules, size: int, archive: Archive) -> SizedRows:
    """Yield a single-chunk archive as one row holding both the chunk and the archive's content.

    For a larger archive, yield its parts followed by a row with its content.
    """
    chunks = _read_chunks(rules, size, archive)
    outcome = ACCEPTED
    try:
        first_chunks = list(islice(chunks, 2))
        if len(first_chunks) == 1:
            row, num_bytes = build_archive_row(
                archive, ACCEPTED, **_chunk_to_dict(first_chunks[0])
            )
            yield row, num_bytes + len(first_chunks[0].text)
            return
        outcome = SPLIT
        yield from map(part_row, chain(first_chunks, chunks))
        yield build_archive_row(archive, SPLIT)
    except ArchiveRejectedError as error:
        yield build_archive_row(archive, outcome, archive_problem=str(error))


def _parse_chunk_for_routing(chunk: Chunk) -> SizedRows:
    yield _chunk_to_dict(chunk) | {"outcome": ACCEPTED}, len(chunk.text)


def _unpack_chunk_or_parts(rules: CsvRules, size: int, archive: Archive) -> SizedRows:
    """Yield an archive's single chunk or its parts. A read error is reported in a final row."""
    chunks = _read_chunks(rules, size, archive)
    header = []
    try:
        first_chunks = list(islice(chunks, 2))
        header = first_chunks[0].header
        if len(first_chunks) == 1:
            yield from _parse_chunk_for_routing(first_chunks[0])
        else:
            yield from map(part_row, chain(first_chunks, chunks))
    except ArchiveRejectedError as error:
        yield {"archive_problem": str(error), "header": header}, 0


def _chunk_to_dict(chunk: Chunk) -> dict:
    return dict(
        header=chunk.header,
        records_before=chunk.records_before,
        records=chunk.records(),
    )


def _read_chunks(rules: CsvRules, size: int, archive: Archive) -> Iterator[Chunk]:
    open_member, delimiter = _find_table_member(rules, archive)
    try:
        encoding = _detect_encoding(rules, open_member)
        with io.TextIOWrapper(open_member(), encoding, newline="") as stream:
            yield from cut_chunks(stream, delimiter, size)
    except (*CORRUPT_ZIP_ERRORS, csv.Error) as error:
        raise ArchiveRejectedError("unreadable_csv") from error


def _find_table_member(
    rules: CsvRules, archive: Archive
) -> tuple[Callable[[], BinaryIO], str]:
    """Return a callable that opens the archive's single data file, and that file's delimiter."""
    if rules.accept_bare_csv and archive.path.lower().endswith(".csv"):
        return archive.open, ","
    zip_file = archive.directory()
    for suffix, delimiter in {".csv": ",", **rules.fallback_delimiters}.items():
        entries = [
            e for e in zip_file.infolist() if e.orig_filename.lower().endswith(suffix)
        ]
        if len(entries) == 1:
            return partial(zip_file.open, entries[0]), delimiter
        if entries and suffix == ".csv":
            raise ArchiveRejectedError("multiple_csv")
    raise ArchiveRejectedError("no_csv")


def _detect_encoding(rules: CsvRules, open_member: Callable[[], BinaryIO]) -> str:
    if rules.fallback_encoding:
        with open_member() as stream:
            try:
                for _ in codecs.iterdecode(
                    iter(partial(stream.read, 1 << 20), b""), "utf-8"
                ):
                    pass
            except UnicodeDecodeError:
                return rules.fallback_encoding
    return "utf-8-sig"
