"""Releases whose data did not come in time.

Manifests and payloads are two streams of one timeline. A release is judged
when the newest row of either lies more than the allowed time behind the run
that first named it: everything that could still have come in time is then
within the watermark. What a slice has to remember are its judged releases,
and the runs and payloads of that last stretch of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from grainline.functions.time import epoch_micros, from_epoch_micros, parse_source_timestamp_strict
from grainline.operators import payloads as P
from grainline.operators.joins import bounded_broadcast
from grainline.plans.ingest import RUN_PAYLOAD_VALIDATION_SQL
from grainline.schemas import SLICE_KEY
from grainline.session import workspace
from grainline.sources.tables import Tables
from grainline.streaming.jobs import stream_table
from grainline.streaming.sinks import idempotent_batches, read_batches, run_available

MAX_HOURS = 24

_MISSED = "commodity_code long, market_year int, release_us long, due_us long, refused long"
_STATE = "judged array<long>, runs array<long>, releases array<long>, fetched array<long>, usable array<boolean>"
_REPORT = T.StructType(
    [
        T.StructField("commodity_code", T.LongType()),
        T.StructField("market_year", T.IntegerType()),
        T.StructField("release_time_stamp", T.TimestampNTZType()),
        T.StructField("due_since", T.TimestampNTZType()),
        T.StructField("refused", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _timeline(manifests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Both streams as ``(slice, at_us, release_us, usable)``: ``usable`` is null for a manifest row."""
    release = parse_source_timestamp_strict(F.col("release_time_stamp"), "release_time_stamp")
    named = manifests.select(
        *SLICE_KEY, epoch_micros(F.col("run_at")).alias("at_us"), epoch_micros(release).alias("release_us"),
        F.lit(None).cast("boolean").alias("usable"),
    )
    usable = F.col("status").isin("ok", "empty")
    came = P.classify(P.spread(payloads)).select(
        *SLICE_KEY, epoch_micros(F.col("fetched_at")).alias("at_us"), F.lit(None).cast("bigint").alias("release_us"), usable.alias("usable")
    )
    return named.unionByName(came)


def _judge_releases(max_us: int):
    """The per-slice state function, built here so that it ships by value to Python workers."""

    def judge(key, frames, state):
        import pandas as pd

        judged, runs, releases, fetched, usable = state.get if state.exists else ([], [], [], [], [])
        judged, release_of, payloads = set(judged), dict(zip(runs, releases)), list(zip(fetched, usable))
        for rows in frames:
            named = rows[rows["release_us"].notna()]
            for at, release in zip(named["at_us"], named["release_us"]):
                release_of[int(at)] = max(int(release), release_of.get(int(at), int(release)))
            came = rows[rows["usable"].notna()]
            payloads += [(int(at), bool(good)) for at, good in zip(came["at_us"], came["usable"])]
        if None in key or key[0] != key[0] or key[1] != key[1]:
            return  # a row without a slice only tells the time

        now = state.getCurrentWatermarkMs() * 1000
        missed = []
        for at in sorted(run for run in release_of if run < now):
            release = release_of.pop(at)
            if release not in judged:
                judged.add(release)
                in_time = [good for came, good in payloads if at <= came <= at + max_us]
                if not any(in_time):
                    missed.append((key[0], key[1], release, at, len(in_time)))
        payloads = [p for p in payloads if p[0] >= min(release_of, default=now)]
        fetched, usable = [p[0] for p in payloads], [p[1] for p in payloads]
        state.update((sorted(judged), list(release_of), list(release_of.values()), fetched, usable))
        if release_of:
            state.setTimeoutTimestamp(max(1, min(release_of) // 1000))
        if missed:
            yield pd.DataFrame(missed, columns=["commodity_code", "market_year", "release_us", "due_us", "refused"])

    return judge


def run_late_payloads_stream(
    spark: SparkSession, manifests: DataFrame, payloads: DataFrame, ledger: DataFrame, root: str,
    max_hours: int = MAX_HOURS, processing_time: str | None = None,
):
    """Report each release once for which no usable payload came within ``max_hours`` of its first run.

    ``manifests`` has the release of each slice at each ``run_at``, ``payloads``
    what was fetched. Releases that the static ``ledger`` holds are not
    waited for. Rows may come in any order as long as they are no more than
    ``max_hours`` older than the newest one read before; older ones are too
    late to count.
    """
    clock = _timeline(manifests, payloads).withColumn("at", F.timestamp_micros("at_us"))
    missed = clock.withWatermark("at", f"{max_hours} hours").groupBy(*SLICE_KEY).applyInPandasWithState(
        _judge_releases(max_hours * 3_600_000_000), _MISSED, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    stored = bounded_broadcast(ledger.select(*SLICE_KEY, "release_time_stamp").distinct())

    def report(batch: DataFrame) -> DataFrame:
        named = batch.select(
            *SLICE_KEY, from_epoch_micros(F.col("release_us")).alias("release_time_stamp"),
            from_epoch_micros(F.col("due_us")).alias("due_since"), "refused",
        )
        return named.join(stored, [*SLICE_KEY, "release_time_stamp"], "left_anti").select(_REPORT.names[:-1])

    sink = idempotent_batches(f"{root}/missed", report)
    return run_available(missed.writeStream.outputMode("append").foreachBatch(sink), f"{root}/checkpoint", processing_time)


def late_payloads_current(spark: SparkSession, root: str) -> DataFrame:
    """All releases reported so far."""
    return read_batches(spark, f"{root}/missed", _REPORT).drop("batch_id")


def late_payloads_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Watch the folder's manifests and payloads of all runs as streams; returns the releases without data in time."""
    root = workspace(spark, "late_payloads_stream")
    tables = Tables(spark, folder)
    streams = [stream_table(spark, folder, name, schema=tables[name].schema) for name in ("run_releases", "run_payloads")]
    run_late_payloads_stream(spark, *streams, tables["release_ledger"], root)
    return late_payloads_current(spark, root)


LATE_PAYLOADS_SQL = f"""
with runs as (
    select commodity_code, market_year, run_at, max(strptime(release_time_stamp, '%Y-%m-%dT%H:%M:%S')) as release_time_stamp
    from run_releases where commodity_code is not null and market_year is not null group by all
), due as (
    select commodity_code, market_year, release_time_stamp, min(run_at) as due_since, min(run_at) + interval {MAX_HOURS} hour as deadline
    from runs anti join release_ledger using (commodity_code, market_year, release_time_stamp)
    where release_time_stamp is not null group by all
)
select d.commodity_code, d.market_year, d.release_time_stamp, d.due_since, count(v.status) as refused
from due d left join ({RUN_PAYLOAD_VALIDATION_SQL}) v
    on v.commodity_code = d.commodity_code and v.market_year = d.market_year and v.fetched_at between d.due_since and d.deadline
where d.deadline < greatest((select max(run_at) from run_releases), (select max(fetched_at) from run_payloads))
group by all having count(*) filter (v.status in ('ok', 'empty')) = 0
"""
