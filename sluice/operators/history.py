"""SCD Type 2 history: collapse consecutive rows with equal attributes into numbered versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.dates import utc_hour
from sluice.operators.joins import lookup
from sluice.storage.scratch import materialize


def build_scd2_versions(
    observations: DataFrame,
    key: str,
    attributes: Sequence[str],
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 versions per key, starting a new version whenever ``attributes`` change.

    Each row represents ``sightings`` identical observations from ``valid_from`` to ``last_seen``.
    Rows are ordered by ``valid_from``, then ``tiebreakers``. To extend an existing history, pass
    its current version as the first row, with the number of ``earlier_versions``.

    Keys may be heavily skewed, so no window covers all of a key's rows. Runs of equal attributes
    are found within each hour, then merged using a window over one summary row per hour.
    """
    hour_keys = [key, "_hour"]
    hour_window = Window.partitionBy(*hour_keys).orderBy("valid_from", *tiebreakers)
    state = F.col("_state")
    is_run_start = ~state.eqNullSafe(F.lag(state).over(hour_window))
    runs = (
        observations.withColumns(
            {"_hour": utc_hour("valid_from"), "_state": F.struct(*attributes)}
        )
        .withColumn("_opens", is_run_start)
        .withColumn("_run", F.count_if("_opens").over(hour_window))
        .groupBy(*hour_keys, "_run", "_state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            *(F.sum(name).alias(name) for name in ("sightings", "earlier_versions")),
        )
    )
    runs = materialize(runs, "runs")

    hourly = runs.groupBy(*hour_keys).agg(
        F.max("_run").alias("_runs"),
        F.zeroifnull(F.sum("earlier_versions")).alias("_earlier"),
        F.min_by(state, "_run").alias("_first"),
        F.max_by(state, "_run").alias("_last"),
    )
    key_window = Window.partitionBy(key).orderBy("_hour")
    continues_run = (
        F.col("_first").eqNullSafe(F.lag("_last").over(key_window)).cast("int")
    )
    offsets = hourly.withColumn(
        "_opened", F.expr("_earlier + _runs") - continues_run
    ).select(
        *hour_keys,
        (F.sum("_opened").over(key_window) - F.col("_runs")).alias("_offset"),
    )

    # Also emit each run under the previous version number, to supply that version's valid_to.
    exploded = lookup(runs, offsets, hour_keys, "inner").selectExpr(
        "*", "explode(array(0, 1)) AS _back"
    )
    is_own_version = F.col("_back") == 0
    version_no = F.expr("int(_offset + _run - _back) AS version_no")
    versions = exploded.groupBy(key, version_no).agg(
        F.max(F.when(is_own_version, state)).alias("_state"),
        F.min(F.when(is_own_version, F.col("valid_from"))).alias("valid_from"),
        F.min(F.when(~is_own_version, F.col("valid_from"))).alias("valid_to"),
        F.sum(F.when(is_own_version, F.col("sightings"))).alias("sightings"),
        F.max(F.when(is_own_version, F.col("last_seen"))).alias("last_seen"),
    )
    return versions.filter(F.isnotnull("sightings")).select(
        key,
        "version_no",
        "_state.*",
        "valid_from",
        "valid_to",
        "sightings",
        "last_seen",
    )
