"""Keyed text records: state vectors as ``table:<32 hex>`` keys with a map of field name to text.

This is the layout a key-value store holds the vectors in. Converting to records (export) and back
(typed read), key scans, batched point reads and the clean-and-enrich pass are all column expressions
on a ``key string, fields map<string,string>`` DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.functions.text import to_double
from skyframe.schemas import REQUIRED_FIELDS, STATE_COLUMNS, STATE_FIELDS

STATE_PREFIX = "state_vectors:"
FLIGHT_PREFIX = "flights:"
# Fields whose stored text 'NaN' marks a record for deletion (six of the required fields).
KEYED_NAN_FIELDS = ["lon", "lat", "time", "geoaltitude", "velocity", "callsign"]


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of a typed value: 'true'/'false', decimal digits, Java double notation, strings as is."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def record_key(df: DataFrame, table: str, cols: list[str], position: list[Column]) -> Column:
    """Deterministic key ``table:`` + md5 of the row content and its position in the input.

    The position (for a file scan: file path and row index) tells identical copies apart without a
    window over groups of copies, so the key needs no shuffle and a rerun gives the same keys.
    """
    content = F.to_json(F.struct(*[F.col(c) for c in cols]))
    pos = F.concat_ws("#", *[p.cast("string") for p in position])
    return F.concat(F.lit(table), F.md5(F.concat(content, F.lit("\u0001"), pos)))


def fields_map(fields: list[tuple[str, T.DataType]]) -> Column:
    """Map of field name to text, leaving out null fields."""
    entries = F.create_map(*[c for n, t in fields for c in (F.lit(n), value_text(F.col(n), t))])
    return F.map_filter(entries, lambda _, text: text.isNotNull())


def to_hash_records(df: DataFrame, table: str = STATE_PREFIX, position: list[Column] | None = None) -> DataFrame:
    """One keyed record per input row, duplicates included; ``hour`` is not a record field.

    ``position`` must identify each row of ``df`` stably (see :func:`file_position`); without it the
    rows are numbered within groups of identical copies, which is only suitable for small inputs.
    """
    if position is None:
        from pyspark.sql import Window

        w = Window.partitionBy(*[F.col(c) for c in STATE_COLUMNS]).orderBy(F.lit(1))
        df = df.withColumn("_copy", F.row_number().over(w))
        position = [F.col("_copy")]
    return df.select(
        record_key(df, table, STATE_COLUMNS, position).alias("key"),
        fields_map(STATE_FIELDS).alias("fields"),
    )


def file_position() -> list[Column]:
    """Stable position of a row read from files: its file path and row index within the file."""
    return [F.col("_metadata.file_path"), F.col("_metadata.row_index")]


def file_position_columns() -> list[Column]:
    """The columns of :func:`file_position` under the names ``_file`` and ``_row``, to carry through a select."""
    return [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]


def _field(name: str) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(name))


def parse_field(name: str, dtype: T.DataType) -> Column:
    """Typed value of a stored field: absent is null, text that does not parse is null."""
    v = _field(name)
    if isinstance(dtype, T.BooleanType):
        return F.when(v == F.lit("true"), F.lit(True)).when(v == F.lit("false"), F.lit(False))
    if isinstance(dtype, T.IntegerType):
        return F.when(v.rlike(r"^[+-]?[0-9]+\z"), v.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return to_double(v)
    return v


def read_keyed(records: DataFrame, prefix: str = STATE_PREFIX) -> DataFrame:
    """State-vector records back as typed columns, with ``key`` and the ``geo`` text."""
    sv = scan_prefix(records, prefix)
    return sv.select(
        "key", *[parse_field(n, t).alias(n) for n, t in STATE_FIELDS], _field("geo").alias("geo")
    )


def scan_prefix(records: DataFrame, prefix: str = STATE_PREFIX) -> DataFrame:
    """Records whose key starts with ``prefix``, case-sensitively; pushed to the scan as a prefix filter."""
    if prefix == "":
        return records
    return records.where(F.col("key").startswith(prefix))


def get_by_key(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Batched point reads: records whose key is in ``keys`` (a one-column DataFrame ``key``).

    A left-semi join on the distinct requested keys; the optimizer broadcasts the key list when its
    measured size allows, and a repeated key in the list never repeats a record.
    """
    wanted = keys.select(F.col(keys.columns[0]).alias("key")).distinct()
    return records.join(wanted, on="key", how="left_semi")


def _missing_any(fields: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [~F.map_contains_key("fields", f) for f in fields])


def _nan_any(fields: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(_field(f) == F.lit("NaN"), F.lit(False)) for f in fields])


def add_geo(records: DataFrame) -> DataFrame:
    """Geo point text per state-vector record: the existing field, else stored 'lon,lat', else null."""
    sv = scan_prefix(records, STATE_PREFIX)
    has_geo = F.map_contains_key("fields", "geo")
    both = F.map_contains_key("fields", "lon") & F.map_contains_key("fields", "lat")
    made = F.when(both, F.concat(_field("lon"), F.lit(","), _field("lat")))
    return sv.select(
        "key",
        F.when(has_geo, _field("geo")).otherwise(made).alias("geo"),
        (~has_geo & both).alias("added"),
    )


def classify_records(records: DataFrame) -> DataFrame:
    """State-vector records with ``action``: 'deleted_missing', 'deleted_nan', 'processed' or 'already_geo'."""
    sv = scan_prefix(records, STATE_PREFIX)
    action = (
        F.when(_missing_any(REQUIRED_FIELDS), F.lit("deleted_missing"))
        .when(_nan_any(KEYED_NAN_FIELDS), F.lit("deleted_nan"))
        .when(F.map_contains_key("fields", "geo"), F.lit("already_geo"))
        .otherwise(F.lit("processed"))
    )
    return sv.withColumn("action", action)


def cleaning_report(records: DataFrame) -> DataFrame:
    """What cleaning would delete and enrich, as one row of counts; nothing is changed."""
    c = classify_records(records)
    a = F.col("action")
    return c.agg(
        F.count("*").alias("examined"),
        F.count_if(a == "deleted_missing").alias("deleted_missing"),
        F.count_if(a == "deleted_nan").alias("deleted_nan"),
        F.count_if(a == "processed").alias("processed"),
        F.count_if(a == "already_geo").alias("already_geo"),
    )


def clean_records(records: DataFrame) -> DataFrame:
    """The store after cleaning: rejected state-vector records removed, missing geo points added.

    Records of other tables pass unchanged. Returns ``key, fields, action`` where ``action`` is null for
    records of other tables; callers keep rows whose action is not a deletion.
    """
    is_sv = F.col("key").startswith(STATE_PREFIX)
    others = records.where(~is_sv | F.col("key").isNull()).withColumn("action", F.lit(None).cast("string"))
    c = classify_records(records)
    geo = F.concat(_field("lon"), F.lit(","), _field("lat"))
    fields = F.when(
        F.col("action") == "processed", F.map_concat(F.col("fields"), F.create_map(F.lit("geo"), geo))
    ).otherwise(F.col("fields"))
    enriched = c.select("key", fields.alias("fields"), "action")
    return enriched.unionByName(others)


def flight_records(flights: DataFrame) -> DataFrame:
    """One keyed record per flight: address, callsign, first/last seen and the track as JSON text."""
    key = F.concat(
        F.lit(FLIGHT_PREFIX),
        F.md5(F.to_json(F.struct("icao24", "callsign", "firstseen"))),
    )
    def entry(name, value):
        return F.struct(F.lit(name).alias("k"), value.alias("v"))

    fields = F.map_from_entries(F.filter(F.array(
        entry("icao24", F.col("icao24")),
        entry("callsign", F.col("callsign")),
        entry("firstseen", F.col("firstseen").cast("string")),
        entry("lastseen", F.col("lastseen").cast("string")),
        entry("track", F.to_json("track")),
    ), lambda e: e["v"].isNotNull()))
    return flights.select(key.alias("key"), fields.alias("fields"))
