"""Sequential reference readers for feed and paper archives, independent of the library code."""

import hashlib
import io
import json
import math
import re
import zipfile
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time

from tests.helpers import table_rows

COLUMNS = ["id", "date", "source", "measure_one", "measure_two"]
NULL_TOKENS = {"", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "None", "NULL", "null"}
PAPER_KEYS = [
    "paper_id",
    "metadata",
    "body_text",
    "ref_entries",
    "back_matter",
    "bib_entries",
]


@dataclass
class Archive:
    path: str
    arrived_at: datetime
    content: bytes
    reason: str | None = None
    header: list[str] | None = None
    texts: list[dict] = field(default_factory=list)
    records: list[tuple] = field(default_factory=list)
    violations: list[tuple] = field(default_factory=list)
    members: list[tuple] = field(default_factory=list)

    @property
    def digest(self) -> str:
        return hashlib.sha1(self.content).hexdigest()

    def entries(
        self, suffix: str = ""
    ) -> list[tuple[int, zipfile.ZipInfo, bytes | None]]:
        """Return the ordinal, ``ZipInfo`` and bytes of each member ending in ``suffix``."""
        if not self.path.lower().endswith(".zip"):
            self.reason = "not_zip_name"
        elif not zipfile.is_zipfile(io.BytesIO(self.content)):
            self.reason = "unreadable_zip"
        if self.reason:
            return []
        matches = []
        zip_file = zipfile.ZipFile(io.BytesIO(self.content))
        for ordinal, entry in enumerate(zip_file.infolist(), 1):
            if entry.filename.lower().endswith(suffix):
                try:
                    matches.append((ordinal, entry, zip_file.read(entry)))
                except zipfile.BadZipFile:
                    matches.append((ordinal, entry, None))
        return matches


def archives(data_dir: str, table: str) -> list[Archive]:
    all_archives = [Archive(*row.values()) for row in table_rows(data_dir, table)]
    return sorted(all_archives, key=lambda archive: (archive.arrived_at, archive.path))


def split_csv(text: str, delimiter: str) -> list[list[str]] | None:
    """Parse CSV text into records, character by character. Return None on an unclosed quote."""
    records, fields, state = [], [""], "line start"
    for character in text + "\n":
        if state == "quoted":
            if character == '"':
                state = "after quote"
            else:
                fields[-1] += character
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        elif character == delimiter:
            fields.append("")
            state = "field start"
        elif character in "\r\n":
            if state != "line start":
                records.append(fields)
            fields, state = [""], "line start"
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else records


def parse_field(column: str, text: str, lenient: bool):
    """Parse a non-null field as its column's type. Return None if it is invalid."""
    trimmed = text.strip(" ")
    try:
        if column in ("id", "measure_two") and set(trimmed) <= set("+-0123456789"):
            return int(trimmed) if -(2**63) <= int(trimmed) < 2**63 else None
        if column == "measure_one" and set(trimmed) <= set("+-0123456789.eE"):
            return float(trimmed) if math.isfinite(float(trimmed)) else None
        if column == "date" and (
            date_match := re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text, re.A)
        ):
            return date(*map(int, date_match.groups()))
        if (
            column == "date"
            and lenient
            and re.fullmatch(r"\d\d?/\d\d?/\d{4}", text, re.A)
        ):
            return date(*map(int, reversed(text.split("/"))))
    except ValueError:
        return None
    return text if column == "source" else None


def read_delivery(archive: Archive, lenient: bool = False) -> Archive:
    archive = Archive(archive.path, archive.arrived_at, archive.content)
    archive.reason = _read_csv(archive, lenient)
    return archive


def _read_csv(archive: Archive, lenient: bool) -> str | None:
    delimiter = ","
    if lenient and archive.path.lower().endswith(".csv"):
        payloads = [archive.content]
    else:
        payloads = [data for _, _, data in archive.entries(".csv")]
        if (
            lenient
            and not payloads
            and len(tsv_entries := archive.entries(".tsv")) == 1
        ):
            payloads, delimiter = [tsv_entries[0][2]], "\t"
    if archive.reason or len(payloads) != 1:
        return archive.reason or ("multiple_csv" if payloads else "no_csv")
    if payloads[0] is None:
        return "unreadable_csv"
    try:
        rows = split_csv(payloads[0].decode("utf-8-sig"), delimiter)
    except UnicodeDecodeError:
        rows = split_csv(payloads[0].decode("latin-1"), delimiter) if lenient else None
    if rows is None:
        return "unreadable_csv"

    header, *rows = rows or [[]]
    if lenient:
        header = [
            {"rate": "measure_one"}.get(name.lower(), name.lower()) for name in header
        ]
    archive.header = header
    for ordinal, fields in enumerate(rows, 1):
        raw_values = dict(reversed(list(zip(header, fields))))
        raw_values = {
            name: raw_values[name]
            for name in COLUMNS
            if raw_values.get(name, "") not in NULL_TOKENS
        }
        parsed_values = {
            name: parse_field(name, text, lenient) for name, text in raw_values.items()
        }
        archive.texts.append(raw_values)
        archive.records.append(
            (*map(parsed_values.get, COLUMNS), ordinal, archive.digest, archive.path)
        )
        for name in COLUMNS:
            if name in raw_values and parsed_values[name] is None:
                archive.violations.append(
                    (ordinal, name, "wrong_type", raw_values[name])
                )
            elif name not in raw_values and name in ("id", "measure_two"):
                archive.violations.append((ordinal, name, "null_required", None))
    rejection_checks = {
        "missing_column": not set(COLUMNS) <= set(header),
        "no_rows": not rows,
        "extra_fields": any(len(fields) > len(header) for fields in rows),
        "bad_value": archive.violations,
    }
    return next((reason for reason, failed in rejection_checks.items() if failed), None)


def load_deliveries(deliveries: list[Archive]) -> tuple[list[tuple], list[tuple]]:
    """Return the loaded quotes, without their ingestion time, and the load ledger."""
    quotes_by_key, ledger = {}, []
    for archive in deliveries:
        counts = dict.fromkeys(("sentinel", "null_key", "duplicate", "loaded"), 0)
        for stock, day, broker, measure_one, measure_two, _, *lineage in (
            [] if archive.reason else archive.records
        ):
            if (broker, measure_one) == ("A", 1.0):
                counts["sentinel"] += 1
            elif broker is None or day is None:
                counts["null_key"] += 1
            elif (
                key := (broker, stock, datetime.combine(day, time(), UTC))
            ) in quotes_by_key:
                counts["duplicate"] += 1
            else:
                counts["loaded"] += 1
                date_parts = (
                    day.year,
                    day.month,
                    day.day,
                    day.weekday(),
                    int(day.weekday() > 4),
                )
                quotes_by_key[key] = (
                    *key,
                    measure_one,
                    measure_two,
                    *date_parts,
                    *lineage,
                )
        status = "rejected" if archive.reason else "accepted"
        totals = (sum(counts.values()), *counts.values())
        ledger.append((archive.path, archive.digest, status, archive.reason, *totals))
    return list(quotes_by_key.values()), ledger


def read_paper_archive(archive: Archive) -> Archive:
    """Populate the archive's ``members`` and set its rejection reason, if any.

    Each member is a tuple of (ordinal, name, error, missing keys, document).
    """
    for ordinal, entry, data in archive.entries(".json"):
        archive.members.append(
            (ordinal, entry.filename, *_read_paper(entry.filename, data))
        )
    errors = {member[2] for member in archive.members}
    if not errors:
        archive.reason = archive.reason or "no_json"
    elif errors & {"unreadable", "bad_json", "missing_keys"}:
        archive.reason = "bad_member"
    elif errors == {"id_mismatch"}:
        archive.reason = "no_papers"
    return archive


def _read_paper(filename: str, data: bytes | None) -> tuple:
    try:
        document = json.loads(data.decode("utf-8"))
    except (AttributeError, UnicodeDecodeError):
        return "unreadable", None, None
    except json.JSONDecodeError:
        return "bad_json", None, None
    if not isinstance(document, dict):
        return "bad_json", None, None
    if missing_keys := [key for key in PAPER_KEYS if key not in document]:
        return "missing_keys", ", ".join(missing_keys), None
    if filename.split("/")[-1].split(".")[0] != document["paper_id"]:
        return "id_mismatch", None, None
    return None if author_rows(document) else "unusable", None, document


def author_rows(document: dict) -> list[tuple]:
    """Return (position, name, email, title, text) per author, or no rows for an unusable paper."""
    try:
        title = document["metadata"]["title"]
        authors = document["metadata"]["authors"]
        text = " ".join(section["text"] for section in document["body_text"])
        return [
            (
                position,
                " ".join(
                    author[key]
                    for key in ("first", "last")
                    if author.get(key) is not None
                ),
                author.get("email") or None,
                title,
                text,
            )
            for position, author in enumerate(authors, 1)
        ]
    except (KeyError, TypeError):
        return []
