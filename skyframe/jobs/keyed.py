"""Key-value store jobs: point reads, prefix scans, typed reads, export/load, and the clean-and-enrich pass.

The store is a table of ``key string, fields map<string,string>`` records. Jobs read a dump of it
(``hash_records``) or write a file-backed copy of it under the shared run folder.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe import storage
from skyframe.operators import keyed, quality
from skyframe.schemas import STATE_COLUMNS, TABLE_COLUMNS
from skyframe.sources import keyed as keyed_store
from skyframe.sources import tables

log = logging.getLogger(__name__)

# The fields a search over the cleaned store uses: exact-match tags, numeric ranges and a geo point.
SEARCH_FIELDS = [
    ("icao24", "tag"),
    ("callsign", "tag"),
    ("time", "numeric"),
    ("geoaltitude", "numeric"),
    ("velocity", "numeric"),
    ("geo", "geo"),
]

_DOUBLE_FIELDS_SQL = ["baroaltitude", "geoaltitude", "heading", "lastcontact", "lastposupdate", "lat", "lon",
                      "velocity", "vertrate"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "hash_records").select("key", "fields")


def key_batch(recs: DataFrame) -> DataFrame:
    """A batch of lookup keys derived from the dump: every key, a repeat of it, and altered copies.

    The altered copies (upper case, a leading space) must miss, since keys match exactly.
    """
    k = F.col("key")
    return recs.select(F.explode(F.array(k, k, F.upper(k), F.concat(F.lit(" "), k))).alias("key"))


def get_by_key(spark: SparkSession, data_dir: str, keys: list[str] | DataFrame | None = None) -> DataFrame:
    recs = records(spark, data_dir)
    if keys is None:
        batch = key_batch(recs)
    elif isinstance(keys, DataFrame):
        batch = keys
    else:
        batch = spark.createDataFrame([(k,) for k in keys], "key string")
    return keyed.get_by_key(recs, batch)


GET_BY_KEY_SQL = """
SELECT key, fields FROM hash_records
WHERE key IN (SELECT key FROM hash_records UNION ALL SELECT upper(key) FROM hash_records
              UNION ALL SELECT ' ' || key FROM hash_records)
"""


def read_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.read_keyed(records(spark, data_dir))


def _typed_sql(name: str, dtype: str) -> str:
    v = f"fields['{name}']"
    if dtype == "boolean":
        return f"CASE WHEN {v} = 'true' THEN true WHEN {v} = 'false' THEN false END AS {name}"
    if dtype == "int":
        return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN try_cast({v} AS INTEGER) END AS {name}"
    if dtype == "double":
        return f"try_cast({v} AS DOUBLE) AS {name}"
    return f"{v} AS {name}"


_STATE_TYPES_SQL = [
    ("alert", "boolean"), ("baroaltitude", "double"), ("callsign", "text"), ("geoaltitude", "double"),
    ("heading", "double"), ("icao24", "text"), ("lastcontact", "double"), ("lastposupdate", "double"),
    ("lat", "double"), ("lon", "double"), ("onground", "boolean"), ("spi", "boolean"), ("squawk", "text"),
    ("time", "int"), ("velocity", "double"), ("vertrate", "double"),
]

READ_KEYED_RECORDS_SQL = (
    "SELECT key, " + ", ".join(_typed_sql(n, t) for n, t in _STATE_TYPES_SQL)
    + ", fields['geo'] AS geo FROM hash_records WHERE starts_with(key, 'state_vectors:')"
)


def scan_key_prefix(spark: SparkSession, data_dir: str, prefix: str = keyed.STATE_PREFIX) -> DataFrame:
    return keyed.scan_prefix(records(spark, data_dir), prefix)


SCAN_KEY_PREFIX_SQL = "SELECT key, fields FROM hash_records WHERE starts_with(key, 'state_vectors:')"


def _exported_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state-vector row as a keyed record, keyed by content and file position (stable across runs)."""
    raw = tables.load(spark, data_dir, "state_vectors")
    return keyed.to_hash_records(raw.select(*TABLE_COLUMNS, *keyed.file_position_columns()),
                                 position=[F.col("_file"), F.col("_row")])


def keyed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vectors as keyed text records, store them, and read them back into typed columns."""
    out = storage.run_folder(spark, "keyed_round_trip")
    keyed_store.write_records(_exported_states(spark, data_dir), f"{out}/store", mode="overwrite")
    back = keyed.read_keyed(keyed_store.read_records(spark, f"{out}/store"))
    return back.select(*STATE_COLUMNS)


KEYED_ROUND_TRIP_SQL = (
    "SELECT alert, baroaltitude, callsign, geoaltitude, heading, icao24, lastcontact, lastposupdate, lat, lon, "
    "onground, spi, squawk, time, velocity, vertrate FROM state_vectors"
)


def add_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.add_geo(records(spark, data_dir))


ADD_GEO_SQL = """
SELECT key,
  CASE WHEN map_contains(fields, 'geo') THEN fields['geo']
       WHEN map_contains(fields, 'lon') AND map_contains(fields, 'lat') THEN fields['lon'] || ',' || fields['lat']
  END AS geo,
  NOT map_contains(fields, 'geo') AND map_contains(fields, 'lon') AND map_contains(fields, 'lat') AS added
FROM hash_records WHERE starts_with(key, 'state_vectors:')
"""


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.cleaning_report(records(spark, data_dir)).select(
        *[F.col(c).cast("bigint") for c in ("examined", "deleted_missing", "deleted_nan", "processed", "already_geo")]
    )


_MISSING_SQL = " OR ".join(
    f"NOT map_contains(fields, '{f}')" for f in ["icao24", "lon", "lat", "time", "geoaltitude", "velocity", "callsign"]
)
_NAN_SQL = " OR ".join(
    f"coalesce(fields['{f}'] = 'NaN', false)" for f in ["lon", "lat", "time", "geoaltitude", "velocity", "callsign"]
)

CLEANING_REPORT_SQL = f"""
WITH sv AS (
  SELECT CASE WHEN {_MISSING_SQL} THEN 'deleted_missing' WHEN {_NAN_SQL} THEN 'deleted_nan'
              WHEN map_contains(fields, 'geo') THEN 'already_geo' ELSE 'processed' END AS action
  FROM hash_records WHERE starts_with(key, 'state_vectors:'))
SELECT count(*) AS examined, count(*) FILTER (WHERE action = 'deleted_missing') AS deleted_missing,
  count(*) FILTER (WHERE action = 'deleted_nan') AS deleted_nan,
  count(*) FILTER (WHERE action = 'processed') AS processed,
  count(*) FILTER (WHERE action = 'already_geo') AS already_geo
FROM sv
"""


def clean_store(spark: SparkSession, store: str, cleaned: str) -> dict[str, int]:
    """Clean the store at ``store`` into ``cleaned``: rejected records removed, geo points added.

    Writes the cleaned store, a declaration of its search fields beside it, and returns the counts
    ``deleted`` and ``processed``. The store is rewritten as a new version instead of in place, so a
    failed run leaves the previous version intact.
    """
    classified = keyed.clean_records(keyed_store.read_records(spark, store))
    classified = classified.checkpoint(eager=True)
    keyed_store.write_records(
        classified.where(F.col("action").isNull() | ~F.col("action").startswith("deleted")), cleaned, mode="overwrite"
    )
    row = classified.agg(
        F.count_if(F.col("action").startswith("deleted")).alias("deleted"),
        F.count_if(F.col("action") == "processed").alias("processed"),
    ).first()
    counts = {"deleted": int(row["deleted"] or 0), "processed": int(row["processed"] or 0)}
    fields = spark.createDataFrame(SEARCH_FIELDS, "field string, kind string")
    fields.coalesce(1).write.mode("overwrite").json(f"{cleaned}/_search_fields")
    log.info("cleaned key-value store %s: %s", cleaned, json.dumps(counts))
    return counts


def keyed_store_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the dump into a store, clean it, and return the store's records after cleaning."""
    out = storage.run_folder(spark, "keyed_store_clean")
    keyed_store.write_records(records(spark, data_dir), f"{out}/store-v1", mode="overwrite")
    clean_store(spark, f"{out}/store-v1", f"{out}/store-v2")
    return keyed_store.read_records(spark, f"{out}/store-v2")


KEYED_STORE_CLEAN_SQL = f"""
SELECT key, fields FROM hash_records WHERE NOT starts_with(key, 'state_vectors:') OR key IS NULL
UNION ALL
SELECT key, CASE WHEN map_contains(fields, 'geo') THEN fields
                 ELSE map_concat(fields, MAP {{'geo': fields['lon'] || ',' || fields['lat']}}) END
FROM hash_records
WHERE starts_with(key, 'state_vectors:') AND NOT ({_MISSING_SQL}) AND NOT ({_NAN_SQL})
"""


def load_states(spark: SparkSession, data_dir: str, target: str) -> DataFrame | None:
    """Export every state vector to ``target`` unless it already holds records; returns what was loaded.

    Logs the number of distinct vectors alongside, the figure a load is checked against.
    """
    if not keyed_store.target_is_empty(spark, target):
        log.info("key-value target %s already holds records; nothing loaded", target)
        return None
    distinct = quality.count_distinct_rows(tables.states(spark, data_dir)).first()["n"]
    log.info("loading state vectors: %d distinct rows", distinct)
    exported = _exported_states(spark, data_dir)
    keyed_store.write_records(exported, target, mode="append")
    return keyed_store.read_records(spark, target)


def keyed_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    out = storage.run_folder(spark, "keyed_store_load")
    loaded = load_states(spark, data_dir, f"{out}/store")
    if loaded is None:
        return spark.createDataFrame([], keyed_store.RECORD_SCHEMA)
    return loaded
