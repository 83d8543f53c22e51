"""Explicit schemas for the input tables and stored stages. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by ``columns``."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


LINEAGE_SCHEMA = record(
    meta_sha1_hash=STRING, meta_filename=STRING, meta_ingested_at=TIMESTAMP
)

ARCHIVE_SCHEMA = record(archive_path=STRING, arrived_at=TIMESTAMP, content=BINARY)
QUARANTINED_ARCHIVE_SCHEMA = record(ARCHIVE_SCHEMA, stage=STRING, reason=STRING)
# Archives read from files. A file too large to inline in a row has a location and no content.
ARCHIVE_FILE_SCHEMA = record(ARCHIVE_SCHEMA, location=STRING)
QUARANTINED_FILE_SCHEMA = record(QUARANTINED_ARCHIVE_SCHEMA, location=STRING)

LOAN_CSV_SCHEMA = record(
    id=LONG, date=DATE, source=STRING, measure_one=DOUBLE, measure_two=LONG
)
LOAN_RECORD_SCHEMA = record(LOAN_CSV_SCHEMA, record(row_ordinal=LONG), LINEAGE_SCHEMA)
ARRIVAL_SCHEMA = record(arrived_at=TIMESTAMP, is_recovered=BOOLEAN)
PARSED_FEED_SCHEMA = record(LOAN_RECORD_SCHEMA, ARRIVAL_SCHEMA)
QUOTE_KEY_SCHEMA = record(broker=STRING, stock_id=LONG, trading_datetime=TIMESTAMP)
QUOTE_SCHEMA = record(QUOTE_KEY_SCHEMA, measure_one=DOUBLE, measure_two=LONG)
CALENDAR_SCHEMA = record(
    stats__year=INT,
    stats__month=INT,
    stats__day=INT,
    stats__dow=INT,
    stats__is_weekend=INT,
)
TRANSFORMED_FEED_SCHEMA = record(QUOTE_SCHEMA, CALENDAR_SCHEMA, LINEAGE_SCHEMA)
FINDING_SCHEMA = record(finding_no=LONG, error_type=STRING, error_message=STRING)

PAPER_JSON_SCHEMA = record(
    paper_id=STRING,
    metadata=STRING,
    body_text=STRING,
    ref_entries=STRING,
    back_matter=STRING,
    bib_entries=STRING,
)
PARSED_PAPER_SCHEMA = record(PAPER_JSON_SCHEMA, LINEAGE_SCHEMA)
EXTRACTED_PAPER_SCHEMA = record(
    PAPER_JSON_SCHEMA, record(member_ordinal=INT), LINEAGE_SCHEMA
)
AUTHORSHIP_SCHEMA = record(
    author_pos=INT,
    author_name=STRING,
    author_email=STRING,
    title=STRING,
    full_text=STRING,
)
AUTHOR_SCHEMA = record(record(paper_id=STRING), AUTHORSHIP_SCHEMA, LINEAGE_SCHEMA)
EXTRACTED_AUTHOR_SCHEMA = record(
    record(paper_id=STRING, member_ordinal=INT), AUTHORSHIP_SCHEMA, LINEAGE_SCHEMA
)

COMPANY_SCHEMA = record(
    org_perm_id=STRING, org_name=STRING, ticker_symbol=STRING, is_public=BOOLEAN
)

INPUT_TABLE_SCHEMAS = {
    "feed_archives": ARCHIVE_SCHEMA,
    "loan_records": LOAN_RECORD_SCHEMA,
    "feed_schedules": record(
        feed_id=LONG,
        broker=STRING,
        file_prefix=STRING,
        first_date=DATE,
        last_date=DATE,
        due_minutes=INT,
    ),
    "securities": record(
        stock_id=LONG,
        org_perm_id=STRING,
        ticker_symbol=STRING,
        listed_on=DATE,
        delisted_on=DATE,
    ),
    "brokers": record(broker=STRING, broker_name=STRING),
    "paper_archives": ARCHIVE_SCHEMA,
    "parsed_papers": PARSED_PAPER_SCHEMA,
    "countries": record(
        country_code=STRING,
        country_name=STRING,
        other_names=ArrayType(STRING),
        email_suffixes=ArrayType(STRING),
    ),
    "news_articles": record(article_id=LONG, received_at=TIMESTAMP, xml=STRING),
    "tagger_responses": record(
        response_id=LONG,
        article_id=LONG,
        fetched_at=TIMESTAMP,
        status_code=INT,
        rdf=STRING,
    ),
    "company_lookups": record(
        lookup_id=LONG,
        org_perm_id=STRING,
        fetched_at=TIMESTAMP,
        status_code=INT,
        payload=STRING,
    ),
    "entity_aliases": record(record(alias=STRING, entity_type=STRING), COMPANY_SCHEMA),
}
