"""File-level checks on provider deliveries and their arrival times, run before parsing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import first_matching_label, alias_columns
from sluice.functions.dates import format_date, is_business_day, midnight_utc
from sluice.functions.text import base_name, render_template, stem
from sluice.operators.joins import lookup, union_all
from sluice.operators.ordering import with_row_number
from sluice.sources.archives import list_archive_members, with_sha1_hash
from sluice.sources.tables import read_table

REPORT_DATE = date(2024, 4, 19)

# Maps each archive family to its table and the file suffix of its data members.
FAMILIES = {"feed": ("feed_archives", ".csv"), "papers": ("paper_archives", ".json")}

_DATED_STEM_PATTERN = r"(?s)^(.*)_[0-9]{8}\z"


def delivery_status(
    arrivals: DataFrame, schedules: DataFrame, report_date: date
) -> DataFrame:
    """Classify each feed's expected file for each business day as on time, late or missing."""
    last_day = F.least("last_date", F.lit(report_date))
    expected = (
        schedules.filter(F.col("first_date") <= last_day)
        .withColumn("business_date", F.explode(F.sequence("first_date", last_day)))
        .filter(is_business_day("business_date"))
    )
    name = render_template(
        "{file_prefix}_{day}.zip", day=format_date("business_date", "yyyyMMdd")
    )
    due_epoch = F.unix_seconds(midnight_utc("business_date")) + F.expr(
        "60L * due_minutes"
    )
    expected = expected.withColumns(
        {"name": F.lower(name), "due_at": F.timestamp_seconds(due_epoch)}
    )
    received = arrivals.groupBy(F.lower(base_name("archive_path")).alias("name")).agg(
        F.count("*").alias("files"), F.min("arrived_at").alias("first_arrived_at")
    )
    problem = first_matching_label(
        {"missing": F.isnull("files"), "late": F.expr("first_arrived_at > due_at")}
    )
    return lookup(expected, received, ["name"]).select(
        "feed_id",
        "business_date",
        "broker",
        "due_at",
        F.zeroifnull("files").alias("files"),
        "first_arrived_at",
        F.coalesce(problem, F.lit("on_time")).alias("status"),
    )


def unexpected_files(arrivals: DataFrame, schedules: DataFrame) -> DataFrame:
    """Find files whose names do not match ``<feed prefix>_<eight digits>.zip``, ignoring case."""
    feeds = schedules.groupBy(F.lower("file_prefix").alias("prefix")).agg(
        F.min("feed_id").alias("feed_id")
    )
    file_stem = F.lower(stem("archive_path"))
    files = arrivals.select(
        "archive_path",
        *alias_columns(
            file_name=base_name("archive_path"),
            prefix=F.get(
                F.regexp_extract_all(file_stem, F.lit(_DATED_STEM_PATTERN), 1), 0
            ),
        ),
    )
    problem = first_matching_label(
        {
            "unknown_name": F.isnull("feed_id"),
            "changed_format": F.lower("file_name")
            != F.concat(file_stem, F.lit(".zip")),
        }
    )
    classified = lookup(files, feeds, ["prefix"]).withColumn("problem", problem)
    return classified.filter(F.isnotnull("problem")).select(
        "archive_path", "file_name", "problem", "feed_id"
    )


def redeliveries(digests: DataFrame) -> DataFrame:
    """Return the duplicates of the first file per ``family`` and digest, with their ``copy_no``.

    A provider stuck in a loop can resend one file indefinitely, which would skew a window
    partitioned by digest. Instead, a distributed sort assigns global row numbers, and ``copy_no``
    is derived from each file's offset from the first row of its group.
    """
    group_keys = ["family", "meta_sha1_hash"]
    # Shuffle first so that sampling for range partitioning does not recompute the digests.
    digests = digests.repartition("archive_path")
    numbered = with_row_number(
        digests, [*group_keys, "arrived_at", "archive_path"], "position"
    )
    first_deliveries = numbered.groupBy(*group_keys).agg(
        F.min(F.struct("position", "archive_path", "arrived_at")).alias("first"),
        F.count("*").alias("files"),
    )
    duplicates = lookup(
        numbered, first_deliveries.filter("files > 1"), group_keys, "inner"
    )
    return duplicates.filter("position > first.position").selectExpr(
        "family",
        "archive_path",
        "meta_sha1_hash",
        "position - first.position + 1 AS copy_no",
        "first.archive_path AS first_path",
        "first.arrived_at AS first_arrived_at",
    )


def check_deliveries(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare arrivals with each feed's schedule to find late and missing files."""
    arrivals = read_table(spark, data_dir, "feed_archives")
    return delivery_status(
        arrivals, read_table(spark, data_dir, "feed_schedules"), report_date
    )


def check_unexpected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that match no feed's naming convention, which suggests a name or format change."""
    arrivals = read_table(spark, data_dir, "feed_archives")
    return unexpected_files(arrivals, read_table(spark, data_dir, "feed_schedules"))


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every delivered archive using only its directory metadata."""
    listings = []
    for family, (table, suffix) in FAMILIES.items():
        archives = read_table(spark, data_dir, table).drop("arrived_at")
        members = list_archive_members(archives, suffix)
        listings.append(members.withColumn("family", F.lit(family)))
    entries = union_all(listings).filter(F.isnotnull("member_ordinal"))
    return entries.select(
        "family",
        "archive_path",
        "member_ordinal",
        "member_name",
        "size_bytes",
        "is_wanted",
    )


def archive_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deliveries by content hash, regardless of file name."""
    archives = union_all(
        read_table(spark, data_dir, table).withColumn("family", F.lit(family))
        for family, (table, _) in FAMILIES.items()
    )
    return redeliveries(with_sha1_hash(archives).drop("content"))
