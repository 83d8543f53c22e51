"""Read and validate ZIP archives in which each member is one JSON object, named after its ID."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.columns import first_matching_label
from sluice.functions.json import iter_object_members, replace_lone_surrogates
from sluice.operators.expansion import SizedRows
from sluice.schemas import BINARY, INT, STRING, record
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
    with_parts_unpacked,
)
from sluice.sources.zip_parts import (
    Archive,
    ArchiveRejectedError,
    Member,
    ZipPart,
    split_archive,
)
from sluice.storage.routing import ACCEPTED, Routes

# Member-level problems that reject the whole archive. An ID mismatch only skips the member.
FATAL_PROBLEMS = ("unreadable", "bad_json", "missing_keys")
ID_MISMATCH = "id_mismatch"
SKIPPED = "skipped"
BAD_MEMBER, NO_PAPERS = "bad_member", "no_papers"

# Maximum total size of the members a task buffers at once. Larger archives are split.
PART_BYTES = 16 << 20


def route_json(
    archives: DataFrame,
    id_key: str,
    subtrees: Sequence[str],
    kept: Sequence[str],
    ingested_at: datetime | None = None,
    beside: str | None = None,
) -> Routes:
    """Store the ``kept`` columns of valid archives' documents and quarantine the rest.

    The quarantine holds ``REFUSED`` archives, each with its first invalid ``member_name``, and the
    ``SKIPPED`` members of valid archives. Each member is decompressed at most once.
    """
    keys, ingested_at = [id_key, *subtrees], ingested_at or datetime.now(UTC)

    def validate_parts(parts: DataFrame) -> DataFrame:
        rows = unpack_parts(
            parts, partial(_validate_part, keys), _routed_member_schema(keys)
        )
        return with_lineage(rows, ingested_at, per_member=True)

    is_invalid = F.isnotnull("reason")
    rejection_aggs = {
        "reason": first_matching_label(
            {
                BAD_MEMBER: F.bool_or(is_invalid),
                NO_PAPERS: ~F.bool_or(F.col("outcome") == ACCEPTED),
            }
        ),
        "member_name": F.min_by(
            "member_name", F.when(is_invalid, F.col("member_ordinal"))
        ),
    }
    validated = validate_archives(with_sha1_hash(archives), id_key, subtrees)
    routes = Routes(with_lineage(validated, ingested_at, per_member=True), kept, beside)
    return route_split_archives(routes, validate_parts, rejection_aggs)


def read_zipped_json(
    archives: DataFrame, id_key: str, subtrees: Sequence[str]
) -> DataFrame:
    """Return the ID, subtrees and first ``problem`` of each JSON member in the readable archives.

    Subtrees are kept as raw JSON text to preserve values exactly; a JSON null becomes null. A key
    with a null value counts as present, so ``missing_keys`` lists only absent keys.
    """
    keys, part_bytes = [id_key, *subtrees], PART_BYTES

    def unpack_members(archive: Archive) -> SizedRows:
        try:
            parts = split_archive(archive, archive.directory(), ".json", part_bytes)
        except ArchiveRejectedError:
            return
        yield from (
            _read_documents(keys, parts[0]) if len(parts) == 1 else map(part_row, parts)
        )

    rows = unpack_archives(
        archives, unpack_members, record(_member_schema(keys), part=BINARY)
    )
    return with_parts_unpacked(
        rows, partial(_read_documents, keys), _member_schema(keys)
    )


def validate_archives(
    archives: DataFrame, id_key: str, subtrees: Sequence[str]
) -> DataFrame:
    """Validate archives and return rows with the ``ROUTED_SCHEMA`` columns.

    A valid archive yields its members, a rejected one a single row, and a large one its parts.
    """
    keys = [id_key, *subtrees]
    return unpack_archives(
        archives,
        partial(_validate_archive, keys, PART_BYTES),
        _routed_member_schema(keys),
    )


def matches_member_id(member_name: str, document_id: object) -> bool:
    """Return whether the member's base name, up to its first dot, equals the document ID."""
    return member_name.rpartition("/")[2].partition(".")[0] == document_id


def _member_schema(keys: Sequence[str]) -> StructType:
    metadata = record(
        member_ordinal=INT, member_name=STRING, problem=STRING, missing_keys=STRING
    )
    return record(metadata, **dict.fromkeys(keys, STRING))


def _routed_member_schema(keys: Sequence[str]) -> StructType:
    return record(_member_schema(keys), ROUTED_SCHEMA)


def _validate_archive(
    keys: Sequence[str], part_bytes: int, archive: Archive
) -> SizedRows:
    try:
        parts = split_archive(archive, archive.directory(), ".json", part_bytes)
    except ArchiveRejectedError as error:
        yield build_archive_row(archive, REFUSED, reason=str(error))
        return
    if len(parts) > 1:
        yield from map(part_row, parts)
        yield build_archive_row(archive, SPLIT)
        return
    match rows := [row for part in parts for row in _validate_part(keys, part)]:
        case [({"reason": reason, "member_name": invalid_member}, _)]:
            yield build_archive_row(
                archive, REFUSED, reason=reason, member_name=invalid_member
            )
        case _ if any(row["outcome"] == ACCEPTED for row, _ in rows):
            yield from rows
        case _:
            yield build_archive_row(
                archive, REFUSED, reason=NO_PAPERS if rows else "no_json"
            )


def _validate_part(keys: Sequence[str], part: ZipPart) -> SizedRows:
    """Yield every member with its outcome, or only the first member with a fatal problem."""
    buffered_rows = []
    for row, size in _read_documents(keys, part):
        if row["problem"] in FATAL_PROBLEMS:
            yield row | {"outcome": REFUSED, "reason": BAD_MEMBER}, size
            return
        buffered_rows.append(
            (row | {"outcome": SKIPPED if row["problem"] else ACCEPTED}, size)
        )
    yield from buffered_rows


def _read_documents(keys: Sequence[str], part: ZipPart) -> SizedRows:
    for member in part.members():
        metadata = {"member_ordinal": member.ordinal, "member_name": member.name}
        yield metadata | _read(member, keys), member.size


def _read(member: Member, keys: Sequence[str]) -> dict:
    if (data := member.read()) is None:
        return {"problem": "unreadable"}
    document_id, raw_values = None, {}
    try:
        for key, value, raw_json in iter_object_members(data.decode()):
            raw_values[key] = None if value is None else raw_json
            if key == keys[0]:
                document_id = (
                    replace_lone_surrogates(value) if isinstance(value, str) else None
                )
    except UnicodeDecodeError:
        return {"problem": "unreadable"}
    except ValueError:
        return {"problem": "bad_json"}
    if missing_keys := [key for key in keys if key not in raw_values]:
        return {"problem": "missing_keys", "missing_keys": ", ".join(missing_keys)}
    problem = None if matches_member_id(member.name, document_id) else ID_MISMATCH
    return {key: raw_values[key] for key in keys} | {
        keys[0]: document_id,
        "problem": problem,
    }
