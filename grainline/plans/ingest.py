"""Incremental ingest: fetch only the slices whose release changed, then advance the ledger.

One run of :func:`run_incremental_refresh`:

1. reads the newest committed ledger (none means a first run, so every
   released slice is fetched);
2. diffs the manifest against it and keeps the changed slices (the work list);
3. takes the latest landed payload of each listed slice and lands it again,
   raw, as JSON Lines in the run's folder, so later steps never re-read the
   source;
4. validates every landed payload and records one outcome per listed slice:
   ``replaced`` (valid), ``cleared`` (empty payload: the source withdrew the
   slice), ``quarantined`` (invalid payload; the slice is untouched) or
   ``missing`` (no payload was landed);
5. writes the replacement rows and commits a new slice-store index;
6. only then commits the next ledger, in which quarantined and missing slices
   keep their previous release so that the next run fetches them again.

Every step writes new folders and commits last, so a run stopped anywhere
and started again ends in the same store and ledger.
"""

from __future__ import annotations

import logging
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.operators import payloads as P
from grainline.operators import releases as R
from grainline.operators.joins import bounded_broadcast
from grainline.plans import releases as R_SQL
from grainline.schemas import (
    LOOKUPS,
    SCHEMAS,
    SLICE_KEY,
    WIRE_KEYS,
    WIRE_TIMESTAMP_KEY,
    WIRE_TO_COLUMN,
    conform,
)
from grainline.session import run_token, workspace
from grainline.sinks import store as S
from grainline.sinks import versioned
from grainline.sinks.files import write_csv, write_json_lines
from grainline.sources.documents import read_ledger_csv
from grainline.functions.json import flatten
from grainline.sources.tables import Tables

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = ["commodity_code", "market_year", "outcome", "records", "reason"]
FAILED_OUTCOMES = ["quarantined", "missing"]
TOUCHING_OUTCOMES = ["replaced", "cleared"]
# Slices that a backfill lands and validates together, in as many whole batches as they fill.
SLICES_STAGED = 2000


@dataclass(frozen=True)
class RefreshState:
    """Folders of one deployment: slice store, ledger and per-run records.

    ``ledger_format`` is ``parquet`` or ``csv`` (a headed text file, read
    back by column name).
    """

    root: str
    ledger_format: str = "parquet"

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def failed(self) -> str:
        return f"{self.root}/failed"

    def run(self, token: str) -> str:
        return f"{self.root}/runs/{token}"

    def lookup(self, name: str) -> str:
        return f"{self.root}/lookups/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


@dataclass(frozen=True)
class StagedRefresh:
    """What a refresh will change, worked out and landed before the store or the ledger changes."""

    token: str
    diff: DataFrame
    outcomes: DataFrame
    records: DataFrame

    @property
    def touched(self) -> DataFrame:
        """The slices that get new rows or lose theirs."""
        return self.outcomes.where(F.col("outcome").isin(*TOUCHING_OUTCOMES))


# --- pure plans -------------------------------------------------------------------


def plan_outcomes(work: DataFrame, validation: DataFrame) -> DataFrame:
    """One outcome per work-list slice from the validation of its chosen payload."""
    v = validation.select(*SLICE_KEY, "status", F.col("records").alias("_n"))
    j = work.select(*SLICE_KEY).join(v, SLICE_KEY, "left")
    status = F.col("status")
    outcome = (
        F.when(status.isNull(), "missing")
        .when(status == "ok", "replaced")
        .when(status == "empty", "cleared")
        .otherwise("quarantined")
    )
    return j.select(
        *SLICE_KEY,
        outcome.alias("outcome"),
        F.when(status == "ok", F.col("_n")).when(status == "empty", F.lit(0)).cast("bigint").alias("records"),
        F.when(status.isNotNull() & ~status.isin("ok", "empty"), status).alias("reason"),
    )


def refreshed_store_of(store: DataFrame, outcomes: DataFrame, new_records: DataFrame) -> DataFrame:
    """The store after the run: touched slices lose their rows; replaced ones get the new rows."""
    touched = bounded_broadcast(
        outcomes.where(F.col("outcome").isin(*TOUCHING_OUTCOMES)).select(*SLICE_KEY)
    )
    kept = store.join(touched, SLICE_KEY, "left_anti").select(*store.columns)
    return kept.unionByName(new_records.select(*store.columns))


def next_ledger_of(diff: DataFrame, outcomes: DataFrame, batch: DataFrame | None = None) -> DataFrame:
    """The ledger after the run (see :func:`grainline.operators.releases.advance_ledger`)."""
    failed = outcomes.where(F.col("outcome").isin(*FAILED_OUTCOMES)).select(*SLICE_KEY)
    if batch is not None:
        # Slices outside the batch were not fetched: treat them as not ingested.
        outside = diff.select(*SLICE_KEY).join(batch.select(*SLICE_KEY), SLICE_KEY, "left_anti")
        failed = failed.unionByName(outside)
    return R.advance_ledger(diff, failed)


# --- state ------------------------------------------------------------------------


def read_ledger(spark: SparkSession, state: RefreshState) -> DataFrame | None:
    """The newest committed ledger that was not rolled back, or None before the first run."""
    _, undone = S.undone_versions(spark, state.store)
    if state.ledger_format == "csv":
        path = versioned.latest_version(spark, state.ledger, undone)
        return None if path is None else read_ledger_csv(spark, path)
    return versioned.read_latest(spark, state.ledger, schema=SCHEMAS["release_ledger"], undone=undone)


def write_ledger(spark: SparkSession, state: RefreshState, ledger: DataFrame) -> str:
    """Commit a ledger version with only the slice key and release columns.

    Its commit names the version of the slice index that it belongs to.
    """
    rows, index = ledger.select(*R.LEDGER_COLUMNS), str(S.index_version(spark, state.store))
    if state.ledger_format == "csv":
        return versioned.write_version(spark, state.ledger, lambda path: write_csv(rows, path), index)
    return versioned.save_new_version(spark, rows, state.ledger, index)


def roll_back(spark: SparkSession, state: RefreshState, undo_runs: int) -> None:
    """Bring store and ledger back to where they were before the latest ``undo_runs`` refreshes.

    With fewer refreshes, both go back to where the deployment started. The
    slices of the undone refreshes are due again. Nothing is deleted, and one
    record undoes both: a rollback that stops before it has changed nothing.
    With ``undo_runs`` 0, slices that a stopped refresh left without a ledger
    are undone.
    """
    ledgers = versioned.committed_versions(spark, state.ledger, S.undone_versions(spark, state.store)[1])
    if not ledgers:
        raise ValueError(f"{state.root} has no ledger to go back to")
    target = ledgers[max(0, len(ledgers) - 1 - undo_runs)]
    index = int(versioned.commit_note(spark, target) or 0)
    S.undo_versions(spark, state.store, index, state.ledger, versioned.version_number(target))


def seed_state(
    spark: SparkSession,
    state: RefreshState,
    store_records: DataFrame | list[str],
    ledger: DataFrame | None,
) -> None:
    """Start a deployment from an existing record table and ledger.

    ``store_records`` is either a DataFrame, copied into slice partitions, or
    a list of flat Parquet paths, adopted in place without a copy.
    """
    if isinstance(store_records, list):
        S.adopt_in_place(spark, state.store, store_records)
    else:
        S.adopt(spark, state.store, store_records, run_token())
    if ledger is not None:
        write_ledger(spark, state, R.ledger_slices(ledger))


def _save(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def land_payloads(spark: SparkSession, chosen: DataFrame, path: str) -> DataFrame:
    """Write the raw payloads as JSON Lines and read the landed copy back."""
    write_json_lines(chosen.select(*P.PAYLOAD_KEY, "body"), path)
    return (
        spark.read.schema(SCHEMAS["slice_payloads"])
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .json(path)
    )


def stage_refresh(
    spark: SparkSession,
    state: RefreshState,
    manifest: DataFrame,
    payloads: DataFrame,
    only: DataFrame | None = None,
) -> StagedRefresh:
    """Land and validate the payloads of the changed slices; store and ledger stay as they are.

    ``only`` restricts the work list to the given slice keys (a batch).
    """
    token = run_token()
    run = state.run(token)
    ledger = read_ledger(spark, state)
    diff = _save(spark, R.release_diff(R.typed_manifest(manifest), ledger), f"{run}/diff")
    # The work list is a filter over the small saved diff, so it is not stored again.
    work = R.changed_releases(diff)
    if only is not None:
        work = work.join(bounded_broadcast(only.select(*SLICE_KEY)), SLICE_KEY, "left_semi")

    chosen = P.latest_payloads(payloads).join(
        bounded_broadcast(work.select(*SLICE_KEY)), SLICE_KEY, "left_semi"
    )
    landed = land_payloads(spark, P.spread(chosen), f"{run}/landing")
    classified = P.classify(landed)
    validation = _save(spark, classified.select(*P.PAYLOAD_KEY, "status", "records"), f"{run}/validation")
    outcomes = _save(spark, plan_outcomes(work, validation), f"{run}/outcomes")

    releases = bounded_broadcast(work.select(*SLICE_KEY, F.col("release_time_stamp").alias("_rel")))
    valid = bounded_broadcast(validation.where(F.col("status") == "ok").select(*P.PAYLOAD_KEY))
    new_records = P.records_of(
        landed.join(valid, P.PAYLOAD_KEY, "left_semi").join(releases, SLICE_KEY, "inner"),
        F.col("_rel"),
    )
    return StagedRefresh(token, diff, outcomes, new_records)


def run_incremental_refresh(
    spark: SparkSession,
    state: RefreshState,
    manifest: DataFrame,
    payloads: DataFrame,
    only: DataFrame | None = None,
    staged: StagedRefresh | None = None,
) -> DataFrame:
    """Run one incremental refresh and return its outcomes (one row per work-list slice).

    ``only`` restricts the work list to the given slice keys (a batch). A
    refresh already ``staged``, with its records written, is only committed.
    """
    if staged is None:
        staged = stage_refresh(spark, state, manifest, payloads, only)
        S.write_run(staged.records, state.store, staged.token)
    S.commit_slices(spark, state.store, staged.touched, staged.token)
    write_ledger(spark, state, next_ledger_of(staged.diff, staged.outcomes, only))
    return staged.outcomes.select(*OUTCOME_COLUMNS)


def refresh_lookups_into(spark: SparkSession, state: RefreshState, tables: Tables) -> DataFrame:
    """Type each lookup against its declared schema and store a new snapshot of it.

    An undeclared column fails with its name; a declared column that is
    absent is added as null. Returns one summary row per lookup.
    """
    typed = {name: conform(tables.as_stored(name), SCHEMAS[name], name) for name in LOOKUPS}
    with ThreadPoolExecutor(max_workers=len(LOOKUPS)) as pool:
        paths = dict(
            zip(
                LOOKUPS,
                pool.map(lambda n: versioned.save_new_version(spark, typed[n], state.lookup(n)), LOOKUPS),
            )
        )
    return summarize_lookups(spark, paths)


def summarize_lookups(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per stored lookup snapshot: rows, distinct non-null keys and null keys of its first column."""
    summaries = []
    for name in LOOKUPS:
        snap = spark.read.schema(SCHEMAS[name]).parquet(paths[name])
        key = SCHEMAS[name].fields[0].name
        summaries.append(
            snap.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.col(key)).alias("distinct_keys"),
                F.count_if(F.col(key).isNull()).alias("null_keys"),
            ).select(F.lit(name).alias("lookup"), "rows", "distinct_keys", "null_keys")
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def snapshot_tables(spark: SparkSession, state: RefreshState, tables: Tables) -> dict[str, DataFrame]:
    """The newest stored lookup snapshots, falling back to the source tables."""
    out = {}
    for name in LOOKUPS:
        snap = versioned.read_latest(spark, state.lookup(name), schema=SCHEMAS[name])
        out[name] = snap if snap is not None else tables[name]
    return out


# --- queries over a folder of stored tables ------------------------------------------


def _deployment(spark: SparkSession, folder: str, job: str) -> tuple[RefreshState, Tables]:
    """A fresh deployment seeded from the folder's record table and ledger."""
    tables = Tables(spark, folder)
    state = RefreshState(workspace(spark, job))
    seed_state(spark, state, [tables.path("export_weeks")], tables["release_ledger"])
    return state, tables


def payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every landed payload, before any slice is touched."""
    return P.payload_validation_of(Tables(spark, folder)["slice_payloads"])


def payload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed weekly rows of each slice's latest payload, when that payload is valid."""
    latest = P.latest_payloads(Tables(spark, folder)["slice_payloads"])
    return P.records_of(P.classify(P.spread(latest)))


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a fresh deployment seeded from the folder; one outcome row per work-list slice."""
    state, tables = _deployment(spark, folder, "incremental_refresh")
    return run_incremental_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])


def refreshed_store(spark: SparkSession, folder: str) -> DataFrame:
    """The slice store after the current run's payloads are applied."""
    state, tables = _deployment(spark, folder, "refreshed_store")
    run_incremental_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])
    return S.read_store(spark, state.store)


def next_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger committed at the end of a refresh."""
    state, tables = _deployment(spark, folder, "next_ledger")
    run_incremental_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])
    return read_ledger(spark, state)


def refresh_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Type the four lookups, store new snapshots, and summarise each (rows, distinct and null keys)."""
    tables = Tables(spark, folder)
    state = RefreshState(workspace(spark, "refresh_lookups"))
    return refresh_lookups_into(spark, state, tables)


def run_batched_backfill(
    spark: SparkSession,
    state: RefreshState,
    manifest: DataFrame,
    payloads: DataFrame,
    batch_size: int = 50,
) -> DataFrame:
    """Work through a long work list in batches, oldest market years first.

    Payloads are chosen once and laid out in the order of the batches. Those
    of some batches are landed, validated and written together; then each
    batch commits store and ledger before the next one does, so a stopped
    backfill resumes at the first uncommitted batch. Slices quarantined or
    missing in an earlier batch are not retried within the backfill; their
    ledger entry keeps the old release, so a later refresh or backfill
    retries them.
    """
    work = R.changed_releases(R.release_diff(R.typed_manifest(manifest), read_ledger(spark, state))).select(*SLICE_KEY)
    failed = versioned.read_latest(spark, state.failed)
    if failed is not None:
        work = work.join(failed.select(*SLICE_KEY), SLICE_KEY, "left_anti")
    # The work list has a short row for each slice, so one task can number it.
    place = F.row_number().over(Window.orderBy("market_year", "commodity_code")) - 1
    work = work.withColumn("batch", F.floor(place / batch_size).cast("int"))
    work = work.withColumn("stage", F.floor(F.col("batch") / max(1, SLICES_STAGED // batch_size)).cast("int"))
    root = f"{state.root}/batches/{run_token()}"
    work = _save(spark, work, f"{root}/work")
    chosen = P.latest_payloads(payloads).join(bounded_broadcast(work.select(*SLICE_KEY, "stage")), SLICE_KEY)
    chosen.write.partitionBy("stage").parquet(f"{root}/payloads")
    chosen = spark.read.schema(chosen.schema).parquet(f"{root}/payloads")

    stages = work.groupBy("stage").agg(F.min("batch").alias("first"), F.max("batch").alias("last")).orderBy("stage").collect()
    for stage, first, last in stages:
        own = work.where(F.col("stage") == stage)
        staged = stage_refresh(spark, state, manifest, chosen.where(F.col("stage") == stage).drop("stage"), own)
        S.write_run(staged.records, state.store, staged.token)
        outcomes = _save(spark, staged.outcomes.join(own, SLICE_KEY), f"{root}/outcomes-{stage}")
        unfinished = outcomes.where(F.col("outcome").isin(*FAILED_OUTCOMES))
        failing = {row["batch"] for row in unfinished.select("batch").distinct().collect()}
        before = failed
        for batch in range(first, last + 1):
            # The staged refresh starts from the ledger before its first batch, so each commit repeats the earlier ones.
            done = F.col("batch") <= batch
            so_far = outcomes.where(done)
            run_incremental_refresh(spark, state, manifest, payloads, so_far, replace(staged, outcomes=so_far))
            if batch in failing:
                missed = unfinished.where(done).select(*SLICE_KEY)
                missed = missed if before is None else before.select(*SLICE_KEY).unionByName(missed)
                failed = spark.read.parquet(versioned.save_new_version(spark, missed, state.failed))
    if failed is not None:  # the next backfill tries them again
        versioned.save_new_version(spark, failed.select(*SLICE_KEY).limit(0), state.failed)
    return read_ledger(spark, state)


def batched_backfill(spark: SparkSession, folder: str, batch_size: int = 50) -> DataFrame:
    """Backfill in batches; returns the final ledger."""
    state, tables = _deployment(spark, folder, "batched_backfill")
    return run_batched_backfill(
        spark, state, tables["release_dates"], tables["slice_payloads"], batch_size
    )


def flatten_payload_records(spark: SparkSession, payloads: DataFrame, landing: str) -> DataFrame:
    """Every JSON object of the payloads, one column per leaf field named by its dotted path.

    Objects are landed as JSON Lines under ``landing`` together with their
    payload key, and read back with a schema inferred over all of them, so
    undeclared and nested keys surface as columns (``a.b`` for ``{"a": {"b": ...}}``).
    Keys that differ only in case keep a column each; all but the first of
    them get a number, as in ``weekendingDate (2)``.
    Bodies that are not JSON arrays, and elements that are not objects, yield nothing.
    """
    objects = payloads.select(
        *P.PAYLOAD_KEY, F.explode(F.from_json("body", "array<string>")).alias("record")
    ).where(F.json_object_keys(F.col("record")).isNotNull())
    key = F.to_json(F.struct(*P.PAYLOAD_KEY), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    lines = objects.select(
        F.concat(F.lit('{"slice":'), key, F.lit(',"record":'), F.col("record"), F.lit("}")).alias("value")
    )
    lines.write.mode("errorifexists").text(landing)
    if spark.read.text(landing).isEmpty():
        return payloads.select(*P.PAYLOAD_KEY).limit(0)
    # Column names are told apart by case only in a session of this reader's own.
    reader = spark.newSession()
    reader.conf.set("spark.sql.caseSensitive", "true")
    landed = reader.read.json(landing)
    keyed = landed.select(
        F.col("slice.commodity_code").cast("bigint").alias("commodity_code"),
        F.col("slice.market_year").cast("int").alias("market_year"),
        F.to_timestamp_ntz(F.col("slice.fetched_at"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).alias("fetched_at"),
        "record",
    )
    flat = flatten(keyed, "record", keep=P.PAYLOAD_KEY)
    seen, names = Counter(), []
    for name in flat.columns:
        seen[name.lower()] += 1
        names.append(name if seen[name.lower()] == 1 else f"{name} ({seen[name.lower()]})")
    flat.toDF(*names).write.mode("errorifexists").parquet(f"{landing}-flat")
    return spark.read.parquet(f"{landing}-flat")


def json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every object of the landed payloads with one column per leaf field, for exploring new keys."""
    payloads = Tables(spark, folder)["slice_payloads"]
    return flatten_payload_records(spark, payloads, f"{workspace(spark, 'json_flatten')}/records")


# --- the same results in SQL ---------------------------------------------------

_NUMBER_KEYS_SQL = [k for k in WIRE_KEYS if k != WIRE_TIMESTAMP_KEY]
_WIRE_LIST_SQL = ", ".join(f"'{k}'" for k in WIRE_KEYS)
_BAD_NUMBER_SQL = " or ".join(
    f"coalesce(json_type(elem, '$.{k}') not in ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), false)"
    for k in _NUMBER_KEYS_SQL
)
_TS_SQL = "elem->>'weekEndingDate'"


def _validation_sql(source: str) -> str:
    return f"""
with p as (
    select commodity_code, market_year, fetched_at, body,
        case when json_valid(body) then json_type(body) = 'ARRAY' else false end as is_array
    from {source}
), e as (
    select commodity_code, market_year, fetched_at, unnest(json_extract(body, '$[*]')) as elem
    from p where is_array
), f as (
    select commodity_code, market_year, fetched_at, count(*) as n,
        bool_or(json_type(elem) <> 'OBJECT') as not_object,
        bool_or(json_type(elem) = 'OBJECT'
                and len(list_filter(json_keys(elem), lambda k: not list_contains([{_WIRE_LIST_SQL}], k))) > 0)
            as undeclared,
        bool_or(coalesce(json_type(elem, '$.weekEndingDate') not in ('NULL'), false)
                and not coalesce(json_type(elem, '$.weekEndingDate') = 'VARCHAR'
                    and regexp_full_match({_TS_SQL}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                    and try_strptime({_TS_SQL}, '%Y-%m-%dT%H:%M:%S') is not null, false)) as bad_ts,
        bool_or({_BAD_NUMBER_SQL}) as bad_number
    from e group by all
)
select p.commodity_code, p.market_year, p.fetched_at,
    case when not p.is_array or coalesce(f.not_object, false) then 'malformed_json'
         when f.undeclared then 'undeclared_key'
         when f.bad_ts then 'bad_timestamp'
         when f.bad_number then 'bad_number'
         when coalesce(f.n, 0) = 0 then 'empty'
         else 'ok' end as status,
    case when not p.is_array or coalesce(f.not_object, false) then null
         else coalesce(f.n, 0) end as records
from p left join f using (commodity_code, market_year, fetched_at)
"""


PAYLOAD_VALIDATION_SQL = _validation_sql("slice_payloads")
RUN_PAYLOAD_VALIDATION_SQL = _validation_sql("run_payloads")

LATEST_PAYLOADS_SQL = """
select p.* from slice_payloads p
join (select commodity_code, market_year, max(fetched_at) as fetched_at from slice_payloads group by all) l
  using (commodity_code, market_year, fetched_at)
"""


def _records_sql(payloads: str, release: str = "") -> str:
    cols = []
    for wire, column in WIRE_TO_COLUMN.items():
        if wire == WIRE_TIMESTAMP_KEY:
            cols.append(f"strptime(elem->>'{wire}', '%Y-%m-%dT%H:%M:%S') as {column}")
        else:
            cols.append(f"cast(trunc(cast(elem->>'{wire}' as double)) as bigint) as {column}")
    extra = f", {release} as data_release_date" if release else ""
    return f"""
select {", ".join(cols)}{extra}, market_year
from (select *, unnest(json_extract(body, '$[*]')) as elem from ({payloads}) x) y
"""


_OK_LATEST_SQL = f"""
select l.* from ({LATEST_PAYLOADS_SQL}) l
join ({PAYLOAD_VALIDATION_SQL}) v using (commodity_code, market_year, fetched_at)
where v.status = 'ok'
"""

PAYLOAD_RECORDS_SQL = _records_sql(_OK_LATEST_SQL)

_OUTCOMES_SQL = f"""
select w.commodity_code, w.market_year, w.release_time_stamp,
    case when v.status is null then 'missing'
         when v.status = 'ok' then 'replaced'
         when v.status = 'empty' then 'cleared'
         else 'quarantined' end as outcome,
    case when v.status = 'ok' then v.records when v.status = 'empty' then 0 end as records,
    case when v.status not in ('ok', 'empty') then v.status end as reason,
    v.fetched_at
from ({R_SQL.CHANGED_RELEASES_SQL}) w
left join (
    select v.* from ({PAYLOAD_VALIDATION_SQL}) v
    join (select commodity_code, market_year, max(fetched_at) as fetched_at from slice_payloads group by all) l
      using (commodity_code, market_year, fetched_at)
) v using (commodity_code, market_year)
"""

INCREMENTAL_REFRESH_SQL = f"""
select commodity_code, market_year, outcome, records, reason from ({_OUTCOMES_SQL}) o
"""

NEXT_LEDGER_SQL = f"""
select d.commodity_code, d.market_year,
    case when d.release_time_stamp is not null
          and coalesce(o.outcome, '') not in ('quarantined', 'missing')
         then d.release_time_stamp else d.previous_release_time_stamp end as release_time_stamp
from ({R_SQL.RELEASE_DIFF_SQL}) d
left join ({_OUTCOMES_SQL}) o using (commodity_code, market_year)
"""

_STORE_COLUMNS_SQL = ", ".join(f.name for f in SCHEMAS["export_weeks"].fields)

REFRESHED_STORE_SQL = f"""
select {_STORE_COLUMNS_SQL} from export_weeks e
where not exists (
    select 1 from ({_OUTCOMES_SQL}) o
    where o.outcome in ('replaced', 'cleared')
      and o.commodity_code = e.commodity_code and o.market_year = e.market_year
)
union all
select {_STORE_COLUMNS_SQL} from ({_records_sql(
    f"select p.*, o.release_time_stamp from slice_payloads p join ({_OUTCOMES_SQL}) o "
    "using (commodity_code, market_year, fetched_at) where o.outcome = 'replaced'",
    "release_time_stamp",
)}) r
"""

BATCHED_BACKFILL_SQL = NEXT_LEDGER_SQL

REFRESH_LOOKUPS_SQL = " union all ".join(
    f"select '{name}' as lookup, count(*) as rows, count(distinct {key}) as distinct_keys, "
    f"count(*) filter (where {key} is null) as null_keys from {name}"
    for name, key in (
        ("commodities", "commodity_code"),
        ("countries", "country_code"),
        ("regions", "region_id"),
        ("units", "unit_id"),
    )
)

_UPSERT_CHOSEN_SQL = f"""
select n.commodity_code, n.market_year, n.fetched_at, v.status
from (
    select commodity_code, market_year, max(fetched_at) as fetched_at
    from ({PAYLOAD_VALIDATION_SQL}) v where status in ('ok', 'empty') group by all
) n
join ({PAYLOAD_VALIDATION_SQL}) v using (commodity_code, market_year, fetched_at)
"""

PAYLOAD_STREAM_UPSERT_SQL = f"""
select {_STORE_COLUMNS_SQL} from export_weeks e
where not exists (
    select 1 from ({_UPSERT_CHOSEN_SQL}) c
    where c.commodity_code = e.commodity_code and c.market_year = e.market_year
)
union all
select {_STORE_COLUMNS_SQL} from ({_records_sql(
    f"select p.* from slice_payloads p join ({_UPSERT_CHOSEN_SQL}) c "
    "using (commodity_code, market_year, fetched_at) where c.status = 'ok'",
    "fetched_at",
)}) r
"""
