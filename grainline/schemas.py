"""Declared schemas of every stored table, and the typing helpers around them.

Schemas are fixed and declared, never inferred: a production read binds the
declared types, and a table with an undeclared column is rejected.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight export measures, in the order the source publishes them.
MEASURES = [
    "weekly_exports",
    "accumulated_exports",
    "outstanding_sales",
    "gross_new_sales",
    "current_my_net_sales",
    "current_my_total_commitment",
    "next_my_outstanding_sales",
    "next_my_net_sales",
]

# Source wire keys of a weekly record and the store column each one fills.
WIRE_TO_COLUMN = {
    "commodityCode": "commodity_code",
    "countryCode": "country_code",
    "weeklyExports": "weekly_exports",
    "accumulatedExports": "accumulated_exports",
    "outstandingSales": "outstanding_sales",
    "grossNewSales": "gross_new_sales",
    "currentMYNetSales": "current_my_net_sales",
    "currentMYTotalCommitment": "current_my_total_commitment",
    "nextMYOutstandingSales": "next_my_outstanding_sales",
    "nextMYNetSales": "next_my_net_sales",
    "weekEndingDate": "week_ending_date",
    "unitId": "unit_id",
}
WIRE_KEYS = list(WIRE_TO_COLUMN)
WIRE_TIMESTAMP_KEY = "weekEndingDate"

SLICE_KEY = ["commodity_code", "market_year"]
RECORD_KEY = ["commodity_code", "country_code", "week_ending_date"]


_SIMPLE_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "DATE": T.DateType(),
}


def _struct(columns: str) -> T.StructType:
    """A flat, nullable schema from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name.upper()]))
    return T.StructType(fields)


EXPORT_WEEKS = _struct(
    "commodity_code BIGINT, country_code BIGINT, weekly_exports BIGINT, "
    "accumulated_exports BIGINT, outstanding_sales BIGINT, gross_new_sales BIGINT, "
    "current_my_net_sales BIGINT, current_my_total_commitment BIGINT, "
    "next_my_outstanding_sales BIGINT, next_my_net_sales BIGINT, "
    "week_ending_date TIMESTAMP_NTZ, unit_id BIGINT, data_release_date TIMESTAMP_NTZ, "
    "market_year INT"
)

SCHEMAS: dict[str, T.StructType] = {
    "export_weeks": EXPORT_WEEKS,
    "slice_payloads": _struct(
        "commodity_code BIGINT, market_year INT, fetched_at TIMESTAMP_NTZ, body STRING"
    ),
    "release_dates": _struct(
        "commodity_code BIGINT, market_year INT, market_year_start STRING, "
        "market_year_end STRING, release_time_stamp STRING"
    ),
    "release_ledger": _struct(
        "commodity_code BIGINT, market_year INT, release_time_stamp TIMESTAMP_NTZ"
    ),
    "commodities": _struct("commodity_code BIGINT, commodity_name STRING, unit_id BIGINT"),
    "countries": _struct("country_code BIGINT, country_description STRING, region_id BIGINT"),
    "regions": _struct("region_id BIGINT, region_name STRING"),
    "units": _struct("unit_id BIGINT, unit_names STRING"),
    "commodity_categories": _struct(
        "commodity_code BIGINT, commodity_name STRING, category STRING, "
        "category_total_marker STRING"
    ),
    "category_sheet": _struct(
        "name STRING, category STRING, total STRING, category_total_marker STRING"
    ),
}

LOOKUPS = ["commodities", "countries", "regions", "units"]

# Payload records parsed from the wire: numbers as DOUBLE (a JSON number such as
# 100.0 must still load into a BIGINT column), the week as text for a strict parse.
WIRE_TYPED = T.StructType(
    [
        T.StructField(k, T.StringType() if k == WIRE_TIMESTAMP_KEY else T.DoubleType())
        for k in WIRE_KEYS
    ]
)
# The same keys in records whose numbers all are whole: the values as the store keeps them, but for the week.
WIRE_WHOLE = T.StructType([T.StructField(k, T.StringType() if k == WIRE_TIMESTAMP_KEY else T.LongType()) for k in WIRE_KEYS])
# The same keys with every value kept as its JSON text, to tell a JSON null
# from a value of the wrong JSON type.
WIRE_TEXT = T.StructType([T.StructField(k, T.StringType()) for k in WIRE_KEYS])
# The numbers with all their digits. A text would hold the nearest double of a number with a fraction.
WIRE_EXACT = T.StructType([T.StructField(k, T.DecimalType(38, 18)) for k in WIRE_KEYS if k != WIRE_TIMESTAMP_KEY])


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Cast ``df`` to a declared schema, by column name.

    A column the schema does not declare is an error that names it. A declared
    column that is absent is added as a typed null. Casts run under the
    session's ANSI setting, so a value that does not fit fails the job.
    """
    declared = {f.name for f in schema.fields}
    undeclared = [c for c in df.columns if c not in declared]
    if undeclared:
        raise ValueError(f"{table}: undeclared column(s) {', '.join(undeclared)}")
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table with a declared schema and no rows."""
    return spark.createDataFrame([], schema)


def union_by_name(template: DataFrame, records: DataFrame) -> DataFrame:
    """Append records to a typed template, aligning columns by name.

    Columns missing on either side are filled with nulls and repeated rows are
    kept (bag semantics), as in SQL ``UNION ALL``.
    """
    return template.unionByName(records, allowMissingColumns=True)


_DTYPE_MAP = {
    "int": T.LongType(),
    "int8": T.ByteType(),
    "int16": T.ShortType(),
    "int32": T.IntegerType(),
    "int64": T.LongType(),
    "float": T.DoubleType(),
    "float32": T.FloatType(),
    "float64": T.DoubleType(),
    "str": T.StringType(),
    "string": T.StringType(),
    "object": T.StringType(),
    "bool": T.BooleanType(),
    "boolean": T.BooleanType(),
    "datetime": T.TimestampNTZType(),
}


def registry_from_json(text: str) -> dict[str, T.StructType]:
    """Load a ``{schema: {column: dtype}}`` registry into Spark schemas.

    Dtypes are pandas-style type names (``int64``, ``float64``, ``str``,
    ``bool``) or the tag ``datetime`` for a timestamp without zone.
    """
    out = {}
    for name, columns in json.loads(text).items():
        fields = []
        for column, dtype in columns.items():
            key = str(dtype).lower()
            if key not in _DTYPE_MAP:
                raise ValueError(f"schema {name}: unknown dtype {dtype!r} for {column}")
            fields.append(T.StructField(column, _DTYPE_MAP[key]))
        out[name] = T.StructType(fields)
    return out

