"""The imputed feed preserves lineage columns, which are not needed to compute the estimates."""

from unittest import mock

from sluice.models import measures
from sluice.plans.feed.cleaning import clean_feed
from sluice.schemas import LOAN_RECORD_SCHEMA, TRANSFORMED_FEED_SCHEMA
from sluice.storage.stages import Stages
from tests.awkward_tables import record
from tests.helpers import assert_rows, business_days, make_df, collect_rows


def test_only_rows_to_impute_carry_lineage_through_window_functions(spark, tmp_path):
    records = [
        record(
            1,
            day,
            broker,
            None if (n, broker) == (2, "C") else 0.5,
            n or None,
            file=broker,
        )
        for n, day in enumerate(business_days("2024-02-05", 4))
        for broker in "BCD"
    ]
    df = clean_feed(make_df(spark, records, LOAN_RECORD_SCHEMA)).select(
        TRANSFORMED_FEED_SCHEMA.names
    )
    with mock.patch.object(
        measures, "with_consensus", wraps=measures.with_consensus
    ) as spy:
        measures.impute(df, Stages.under(spark, tmp_path, "s"))
    assert sum("sha-" in repr(row) for row in spy.call_args.args[0].collect()) == 1

    imputed_df = spark.read.parquet(str(tmp_path / "s__imputed"))
    assert imputed_df.columns == [*TRANSFORMED_FEED_SCHEMA.names, "is_estimated"]
    assert_rows(
        imputed_df,
        [(*row[:3], 0.5, *row[4:], row[3] is None) for row in collect_rows(df)],
    )
