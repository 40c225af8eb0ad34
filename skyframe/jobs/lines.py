"""Jobs over the CSV text of state-vector files: typed rows, line quarantine and address checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe import storage
from skyframe.operators import lines, quality
from skyframe.schemas import BOOLEAN_FIELDS, DOUBLE_FIELDS, STATE_COLUMNS, TEXT_FIELDS
from skyframe.sources import tables


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.classify_lines(tables.load(spark, data_dir, "state_lines").select("file", "line_no", "line"))


def read_state_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed state-vector rows from the CSV lines; malformed lines are written to a quarantine table."""
    classified = _classified(spark, data_dir)
    out = storage.run_folder(spark, "read_state_lines")
    tables.write_table(lines.quarantined_lines(classified), f"{out}/quarantine")
    return lines.typed_rows(classified)


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines after each header that cannot become rows, with the reason."""
    return lines.quarantined_lines(_classified(spark, data_dir))


def drop_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good data lines that carry an aircraft address (lines with an empty address are dropped)."""
    return lines.addresses(_classified(spark, data_dir))


# Quote-aware splitting: commas inside double-quoted segments (every second piece when splitting on
# quotes) are masked, the line is split on the remaining commas, and the mask is undone.
_CLASSIFIED_SQL = r"""
WITH l AS (
  SELECT file, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM state_lines
), h AS (
  SELECT file, text AS header,
         list_transform(string_split(text, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS names
  FROM l WHERE line_no = 1
), s AS (
  SELECT l.file, l.line_no, l.line, l.text, h.header, h.names,
         list_transform(
           string_split(array_to_string(list_transform(string_split(l.text, '"'),
             lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(1)) ELSE p END), '"'), ','),
           lambda f: replace(f, chr(1), ',')) AS fields
  FROM l JOIN h USING (file) WHERE l.line_no > 1
), c AS (
  SELECT *, CASE WHEN text = '' THEN 'blank' WHEN text = header THEN 'header'
                 WHEN len(fields) <> len(names) THEN 'field_count' END AS reason
  FROM s
)
"""


def _field_sql(name: str) -> str:
    return f"""nullif(regexp_replace(fields[list_position(names, '{name}')], '^"(.*)"$', '\\1'), '')"""


def _typed_sql(name: str) -> str:
    v = _field_sql(name)
    if name in BOOLEAN_FIELDS:
        return f"CASE WHEN {v} = 'true' THEN true WHEN {v} = 'false' THEN false END AS {name}"
    if name in TEXT_FIELDS:
        return f"{v} AS {name}"
    if name in DOUBLE_FIELDS:
        return f"try_cast({v} AS DOUBLE) AS {name}"
    return f"try_cast({v} AS INTEGER) AS {name}"


_HOUR_SQL = (
    r"CAST(epoch(CAST(regexp_extract(file, '(\d{4}-\d{2}-\d{2})-(\d{2})\.[^/]*$', 1) AS DATE)) AS BIGINT)"
    r" + CAST(regexp_extract(file, '(\d{4}-\d{2}-\d{2})-(\d{2})\.[^/]*$', 2) AS BIGINT) * 3600"
)

READ_STATE_LINES_SQL = (
    _CLASSIFIED_SQL
    + "SELECT file, line_no, "
    + ", ".join(_typed_sql(n) for n in STATE_COLUMNS)
    + f", {_HOUR_SQL} AS hour FROM c WHERE reason IS NULL"
)

CSV_LINE_QUARANTINE_SQL = _CLASSIFIED_SQL + "SELECT file, line_no, reason, line FROM c WHERE reason IS NOT NULL"

DROP_NULL_IDS_SQL = (
    _CLASSIFIED_SQL
    + f"SELECT file, line_no, {_field_sql('icao24')} AS icao24 FROM c "
    + f"WHERE reason IS NULL AND {_field_sql('icao24')} IS NOT NULL"
)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the CSV files carry the same vectors as the hourly table: pairs and leftovers per hour."""
    return quality.reconciliation(lines.typed_rows(_classified(spark, data_dir)), tables.states(spark, data_dir))


_FEED_COLUMNS_SQL = ", ".join([*STATE_COLUMNS, "hour"])
FEED_RECONCILIATION_SQL = f"""
WITH p AS ({READ_STATE_LINES_SQL}),
r AS (
  SELECT {_FEED_COLUMNS_SQL}, sum(a) AS a, sum(b) AS b FROM (
    SELECT {_FEED_COLUMNS_SQL}, 1 AS a, 0 AS b FROM p UNION ALL SELECT {_FEED_COLUMNS_SQL}, 0, 1 FROM state_vectors
  ) GROUP BY ALL
)
SELECT CAST(hour AS BIGINT) AS hour, CAST(sum(least(a, b)) AS BIGINT) AS in_both, CAST(sum(a - least(a, b)) AS BIGINT) AS only_lines,
       CAST(sum(b - least(a, b)) AS BIGINT) AS only_vectors
FROM r GROUP BY hour
"""
