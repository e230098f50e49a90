"""Validation and typing of landed JSON payloads.

A payload is the body the source returned for one slice: a JSON array of
weekly records with the source's wire keys. Every payload is classified
before any slice is touched, with higher-order array functions evaluated in
the JVM on the parsed body (no explode, no shuffle):

``malformed_json``  the body is not a complete JSON array of objects;
``undeclared_key``  an object has a key other than the twelve wire keys;
``bad_timestamp``   a non-null ``weekEndingDate`` is not ``yyyy-MM-ddTHH:mm:ss``;
``bad_number``      another non-null value is not a JSON number (or does not
                    fit a 64-bit integer);
``empty``           the array has no objects (the source withdrew the slice);
``ok``              otherwise.

Missing keys and JSON nulls are allowed and load as nulls.

In most bodies every number is written as a whole one, and a single parse
reads them all as 64-bit integers. Only the other bodies are also read as
text, doubles and decimals, to tell a fraction from a value of a wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from grainline.functions.time import SOURCE_TIMESTAMP_FORMAT, is_source_timestamp
from grainline.operators.joins import bounded_broadcast
from grainline.schemas import (
    SLICE_KEY,
    WIRE_EXACT,
    WIRE_KEYS,
    WIRE_TEXT,
    WIRE_TIMESTAMP_KEY,
    WIRE_TO_COLUMN,
    WIRE_TYPED,
    WIRE_WHOLE,
)

PAYLOAD_KEY = [*SLICE_KEY, "fetched_at"]
STATUSES = ["malformed_json", "undeclared_key", "bad_timestamp", "bad_number", "empty", "ok"]

_NUMBER_KEYS = [k for k in WIRE_KEYS if k != WIRE_TIMESTAMP_KEY]
# A number with a fraction and so many digits that the nearest double may have another whole part, or an exponent.
_LONG_FRACTION = r"[0-9]{15}\.[0-9]|\.[0-9]{15}|[0-9][eE][-+0-9]"
_BIGINT_MIN, _BIGINT_MAX = -(2**63), 2**63 - 1
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrapped(body: Column) -> Column:
    """The body as the only field of an object: a parser reads it to its end, or fails."""
    return F.concat(F.lit('{"a":'), body, F.lit("}"))


def _array_of(body: Column, element: StructType | StringType) -> Column:
    """The body's array, with its elements read as ``element``; null when the body is no array."""
    return F.from_json(_wrapped(body), StructType([StructField("a", ArrayType(element))]), _STRICT_JSON)["a"]


def objects_of(body: Column) -> Column:
    """The body's elements as JSON text; null unless the body is one complete JSON array.

    In an object the body must be the only field, and in a list the only
    element, so that nothing can follow the array.
    """
    alone = F.size(F.json_object_keys(_wrapped(body))) == 1
    listed = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(alone & (listed == 1), _array_of(body, StringType()))


def _with_whole_records(payloads: DataFrame) -> DataFrame:
    """Add ``_whole``: each object's wire values, numbers as 64-bit integers; null when a value of the body is another one."""
    fields = StructType([StructField("a", ArrayType(WIRE_WHOLE)), StructField("unread", StringType())])
    read = F.from_json(_wrapped(F.col("body")), fields, _STRICT_JSON | {"columnNameOfCorruptRecord": "unread"})
    whole = F.when(F.col("_read.unread").isNull(), F.col("_read.a"))
    return payloads.withColumn("_read", read).withColumn("_whole", whole).drop("_read")


def _other_body() -> Column:
    """The body, where its values were not all read as whole numbers; else null."""
    return F.when(F.col("_whole").isNull(), F.col("body"))


def _text_records(body: Column) -> Column:
    """Each object's wire values as their JSON text."""
    return _array_of(body, WIRE_TEXT)


def _typed_records(body: Column) -> Column:
    """Each object's wire values typed; a value of the wrong JSON type becomes null."""
    return _array_of(body, WIRE_TYPED)


def _exact_records(body: Column) -> Column:
    """Each object's numbers with all digits, for bodies with a number that a double may not hold; else no objects."""
    none = F.from_json(F.lit("[]"), ArrayType(WIRE_EXACT))
    return F.when(body.rlike(_LONG_FRACTION), _array_of(body, WIRE_EXACT)).otherwise(none)


def _whole(text: Column, exact: Column) -> Column:
    """The whole part of a JSON number, from its ``exact`` value where there is one, else from its text.

    A cast of the text to a whole number would round, so the fraction is cut off first.
    """
    cut = lambda number: F.when(number < 0, F.ceil(number)).otherwise(F.floor(number)).cast("decimal(38,0)")
    plain = F.substring_index(text, ".", 1).try_cast("decimal(38,0)")
    from_text = F.when(text.contains("E"), cut(text.try_cast("decimal(38,18)"))).otherwise(plain)
    return F.coalesce(cut(exact), from_text)


def classify(payloads: DataFrame) -> DataFrame:
    """Add ``status`` and ``records`` (object count, null when malformed) to each payload."""
    # Each form of the body is parsed once, into a column that the tests share.
    parsed = _with_whole_records(payloads.withColumn("_objects", objects_of(F.col("body"))))
    other = _other_body()
    parsed = parsed.withColumns(
        {
            "_keys": F.flatten(F.transform("_objects", F.json_object_keys)),  # null with an element that is no object
            "_text": _text_records(other),
            "_typed": _typed_records(other),
            "_exact": _exact_records(other),
        }
    )
    objs, keys, text, typed = F.col("_objects"), F.col("_keys"), F.col("_text"), F.col("_typed")
    undeclared = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in WIRE_KEYS]))) > 0
    weeks = F.array_distinct(F.coalesce(F.col("_whole")[WIRE_TIMESTAMP_KEY], text[WIRE_TIMESTAMP_KEY]))
    bad_ts = F.exists(weeks, lambda week: week.isNotNull() & ~F.coalesce(is_source_timestamp(week), F.lit(False)))

    def _bad_number(z):
        tests = []
        for k in _NUMBER_KEYS:
            raw, val = z["text"][k], z["typed"][k]
            fits = _whole(raw, z["exact"][k]).between(F.lit(_BIGINT_MIN), F.lit(_BIGINT_MAX))
            tests.append(raw.isNotNull() & (val.isNull() | ~F.coalesce(fits, F.lit(False))))
        out = tests[0]
        for t in tests[1:]:
            out = out | t
        return out

    zipped = F.arrays_zip(text.alias("text"), typed.alias("typed"), F.col("_exact").alias("exact"))
    bad_number = F.exists(zipped, _bad_number)
    status = (
        F.when(keys.isNull(), "malformed_json")
        .when(undeclared, "undeclared_key")
        .when(bad_ts, "bad_timestamp")
        .when(bad_number, "bad_number")
        .when(F.size(objs) == 0, "empty")
        .otherwise("ok")
    )
    records = F.when(F.col("status") != "malformed_json", F.size(objs).cast("bigint"))
    return parsed.withColumn("status", status).withColumn("records", records).drop("_objects", "_whole", "_keys", "_text", "_typed", "_exact")


def spread(payloads: DataFrame) -> DataFrame:
    """Deal payloads out over tasks.

    Parsing bodies is CPU-bound while payload tables are few rows of large
    text, often in a single file split. Adaptive execution merges small
    partitions again, but leaves work for every core.
    """
    return payloads.repartition(*PAYLOAD_KEY)


def payload_validation_of(payloads: DataFrame) -> DataFrame:
    """One row per payload: its key, ``status`` and ``records``."""
    return classify(spread(payloads)).select(*PAYLOAD_KEY, "status", "records")


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Each slice's payload with the latest ``fetched_at``.

    The latest fetch per slice is found on the key columns alone (the scan
    skips the bodies) and joined back, so bodies are never shuffled.
    """
    latest = payloads.groupBy(*SLICE_KEY).agg(F.max("fetched_at").alias("fetched_at"))
    return payloads.join(bounded_broadcast(latest), PAYLOAD_KEY, "left_semi")


def records_of(classified: DataFrame, release: Column | None = None) -> DataFrame:
    """Typed weekly rows of the ``ok`` payloads, one per JSON object, repeats kept.

    Numbers load as BIGINT truncated toward zero (``100.0`` is 100, ``1.9`` is
    1); ``weekEndingDate`` becomes a timestamp without zone; the market year
    is the payload's slice key. ``release``, when given, fills
    ``data_release_date``. Without a ``status`` column, every payload is
    taken to be already validated as ``ok``.
    """
    ok = classified.where(F.col("status") == "ok") if "status" in classified.columns else classified
    if release is not None:
        ok = ok.withColumn("_release", release)
    zipped = F.arrays_zip(_text_records(_other_body()).alias("text"), _exact_records(_other_body()).alias("exact"))
    cut = lambda r, wire: _whole(r["text"][wire], r["exact"][wire]).cast("bigint")
    value = lambda r, wire: r["text"][wire] if wire == WIRE_TIMESTAMP_KEY else cut(r, wire)
    cut_off = F.transform(zipped, lambda r: F.struct(*[value(r, wire).alias(wire) for wire in WIRE_KEYS]))
    exploded = _with_whole_records(ok).select(
        *SLICE_KEY,
        *(["_release"] if release is not None else []),
        F.explode(F.coalesce(F.col("_whole"), cut_off)).alias("r"),
    )
    cols = []
    for wire, column in WIRE_TO_COLUMN.items():
        read = F.col(f"r.{wire}")
        if wire == WIRE_TIMESTAMP_KEY:
            read = F.to_timestamp_ntz(read, F.lit(SOURCE_TIMESTAMP_FORMAT))
        cols.append(read.alias(column))
    out = exploded.select(
        *cols,
        *([F.col("_release").alias("data_release_date")] if release is not None else []),
        F.col("market_year"),
    )
    return out
