"""Test that series sharing a state store entry keep independent histories."""

import cProfile
import pstats
from dataclasses import replace
from unittest import mock

from sluice.schemas import LOAN_RECORD_SCHEMA
from sluice.storage.stages import Stages
from sluice.streaming.duckdb_sql import OUTLIER_ALERTS_SQL
from sluice.streaming.monitoring import AlertStream
from sluice.streaming.runner import stream_parquet
from sluice.streaming.series_state import OutlierAlerts
from tests.awkward_tables import record
from tests.helpers import assert_matches_sql, at, business_days, make_df, write_tables


def test_series_sharing_shards_alert_independently_across_restart(spark, tmp_path):
    days = business_days("2024-01-01", 30)
    stocks = range(1, 13)
    records = [
        record(
            stock,
            day,
            "B",
            stock + (9.0 if n == 15 + stock else n % 2 / 8),
            n or None,
            stock,
        )
        for n, day in enumerate(days)
        for stock in stocks
    ]
    late_ts = at("2024-03-01T00:00")
    records += [
        record(stock, days[0], "B", 999.0, 999, stock, ingested=late_ts)
        for stock in stocks
    ]

    job = AlertStream(Stages.under(spark, tmp_path / "out", "s"))
    source_dir = str(tmp_path / "inbox")
    job.rule = replace(job.rule, shards=2)
    for batch in records[:200], records[200:]:
        make_df(spark, batch[::-1], LOAN_RECORD_SCHEMA).write.parquet(
            source_dir, mode="append"
        )
        query = job.start(stream_parquet(spark, source_dir, LOAN_RECORD_SCHEMA))
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    data_dir = write_tables(tmp_path / "data", loan_records=records)
    assert_matches_sql(job.result(), data_dir, OUTLIER_ALERTS_SQL)


def test_single_shard_handles_variable_length_series_with_gaps_and_duplicates(
    spark, tmp_path
):
    days = business_days("2024-01-01", 45)
    records = [
        record(
            stock, day, broker, value, None if n % 7 == stock else n % 3, 10 * n + stock
        )
        for n, day in enumerate(days)
        for broker, stock in [("B", 1), ("B", 2), ("C", 3), ("C", 4), ("Ç", 5)]
        for value in [
            float("nan") if n == stock else 50.0 if n == 22 + stock else n % 2 / 8
        ]
        if n < 20 + 5 * stock
    ]
    late_ts = at("2024-06-01T00:00")
    records += [
        record(1, day, "B", 7.0, 99, n, ingested=late_ts)
        for n, day in enumerate(days[20:])
    ]

    job = AlertStream(Stages.under(spark, tmp_path / "out", "s"))
    source_dir = str(tmp_path / "inbox")
    job.rule = replace(job.rule, shards=1)
    for batch in records[:3], records[3:]:
        make_df(spark, batch[::-1], LOAN_RECORD_SCHEMA).repartition(3).write.parquet(
            source_dir, mode="append"
        )
        job.start(
            stream_parquet(spark, source_dir, LOAN_RECORD_SCHEMA)
        ).awaitTermination()
    assert job.result().where("measure_value = 50").count() == 5
    data_dir = write_tables(tmp_path / "data", loan_records=records)
    assert_matches_sql(job.result(), data_dir, OUTLIER_ALERTS_SQL)


def test_batching_and_scoring_avoid_per_row_python_calls(spark):
    df = spark.range(100_000).selectExpr(
        "id % 500 AS stock",
        "timestamp_seconds(id div 500 * 86400) AS traded",
        "id",
        "if(id = 99999, 1000, id % 7) AS price",
    )
    with mock.patch.object(type(df), "mapInArrow", autospec=True) as map_in_arrow:
        OutlierAlerts(["stock"], "traded", ["id"], ["price"], shards=1)(df)
    projected_df, pack_batches, _ = map_in_arrow.call_args.args
    update_state = (
        map_in_arrow.return_value.groupBy().applyInPandasWithState.call_args.args[0]
    )
    batches = projected_df.toArrow().to_batches()
    state = mock.Mock(exists=False)

    def run():
        packed_batches = (batch.to_pandas() for batch in pack_batches(iter(batches)))
        return list(update_state((0,), packed_batches, state))

    (alerts,) = run()
    assert alerts[["stock", "history_rows", "day"]].values.tolist() == [[499, 199, 199]]
    with cProfile.Profile() as profile:
        run()
    assert pstats.Stats(profile).total_calls < 10_000


def test_arrow_batch_byte_limit_is_disabled_only_for_stream(spark, tmp_path):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    source_dir = str(tmp_path / "inbox")
    original_limit, (day,) = spark.conf.get(conf_key), business_days("2024-01-01", 1)
    make_df(spark, [record(1, day, "B", 0.5, 1)], LOAN_RECORD_SCHEMA).write.parquet(
        source_dir
    )
    job = AlertStream(Stages.under(spark, tmp_path / "out", "s"))
    observed = []

    def capture_batch(batch, batch_id):
        observed.append((batch.count(), batch.sparkSession.conf.get(conf_key)))

    with mock.patch.object(job, "process", capture_batch):
        job.start(
            stream_parquet(spark, source_dir, LOAN_RECORD_SCHEMA)
        ).awaitTermination()
    assert observed == [(0, str(2**31 - 1))]
    assert spark.conf.get(conf_key) == original_limit
