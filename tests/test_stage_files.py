"""Tests for externally produced CSV stages and per-delivery stage files."""

import math
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from sluice import cli
from sluice.errors import TransformationError
from sluice.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from sluice.storage.stages import Stages, open_stage
from tests.helpers import assert_rows, at, table_rows

PARSED_HEADER = "id,date,source,measure_one,measure_two,meta_sha1_hash,meta_filename,meta_ingested_at"
LINEAGE_CSV_VALUES = "ab,f.zip,2024-03-07 06:00:00+00:00"


def format_delivery_record(row):
    """Serialize a row as a CSV record in the per-delivery file format."""

    def format_field(value):
        match value:
            case float():
                text = format(Decimal(repr(value)), "f")
                return (
                    (text if "." in text else f"{text}.0")
                    if math.isfinite(value)
                    else ""
                )
            case datetime():
                return str(value.astimezone(at("2000-01-01").tzinfo))
            case date():
                return f"{value} 00:00:00+00:00"
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if re.search('[,"\r\n]', text) else text
        )

    return ",".join(map(format_field, row))


# Intentionally corrupt CSV files.
CORRUPT_FILES = {
    "number": f"{PARSED_HEADER}\n7.5,2024-03-04,B,1,1,{LINEAGE_CSV_VALUES}\n".encode(),
    "short": f"{PARSED_HEADER}\n7,2024-03-04\n".encode(),
    "quote": f'{PARSED_HEADER}\n7,2024-03-04,B,1,1,ab,f.zip,"2024-03-04'.encode(),
    "latin": f"{PARSED_HEADER}\n7,2024-03-04,é,1,1,{LINEAGE_CSV_VALUES}\n".encode(
        "latin-1"
    ),
    "empty": b"",
}


@pytest.mark.parametrize("name", CORRUPT_FILES)
def test_corrupt_file_raises_with_filename_and_writes_no_output(spark, tmp_path, name):
    (tmp_path / f"{name}__parsed.csv").write_bytes(CORRUPT_FILES[name])
    (tmp_path / "sound__parsed.csv").write_text(PARSED_HEADER)
    with pytest.raises(TransformationError, match=f"{name}__parsed.csv"):
        cli.main(["transform-files", str(tmp_path)], spark)
    assert len(list(tmp_path.iterdir())) == 2


def test_stage_supports_mixed_column_orders_and_line_endings(spark, tmp_path):
    schema = record(n=LONG, x=DOUBLE, t=TIMESTAMP, text=STRING)
    noon = at("2024-03-10T12:00")
    rows = [
        (1, float("inf"), noon, text)
        for text in (None, "", ' "a", b ', "a\r\nb\rc\n", "\\")
    ]
    stages = Stages.under(spark, tmp_path, "s", "csv")
    stages.write("parsed", spark.createDataFrame(rows, schema))
    stage_dir = tmp_path / "s__parsed"
    (stage_dir / "lf.csv").write_bytes(
        b"text,t,x,n\nNA,2024-03-10 12:00:00+00:00,1e-3,2\n\n"
    )
    (stage_dir / "crlf.csv").write_bytes(
        b'x,n,more,t,text\r\n,3,?,2024-03-10 12:00:00,"a\r\n\r"\r\n,4,,,\r\n'
    )
    external_rows = [
        (2, 0.001, noon, "NA"),
        (3, None, noon, "a\r\n\r"),
        (4, None, None, None),
    ]
    assert_rows(open_stage(spark, stage_dir, "parsed", schema), rows + external_rows)
