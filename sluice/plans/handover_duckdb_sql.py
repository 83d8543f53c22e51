"""DuckDB reference query for the CSV stage audit. Tests compare job output against its result."""

from sluice.plans.feed import duckdb_sql as feed_sql
from sluice.plans.papers import duckdb_sql as papers_sql

STAGE_ACCOUNT = f"({feed_sql.STAGE_AUDIT}) UNION ALL ({papers_sql.STAGE_ACCOUNT})"
