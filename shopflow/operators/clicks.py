"""Ad clicks: parsing topic records and log lines into typed rows, and back.

A click line is ``<epoch ms> <area> <city> <user id> <ad id>`` with single
spaces. Parsing never throws: each invalid record or line is routed to a
rejects output with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.joins import small_side
from shopflow.functions.parsing import epoch_ms_day, split_click_fields, strip_ws

RECORD_KEY = ("kafka_partition", "kafka_offset")


def dedup_records(records: DataFrame, with_received: bool = True) -> DataFrame:
    """One row per (partition, offset); repeats of a record are copies.

    Copies are equal rows, so a hash-based DISTINCT over the columns kept
    equals de-duplication by the key and avoids the sort-based aggregate
    that ``first()`` over the text value would need. ``received_at`` is kept
    only when asked for.
    """
    keep = [*RECORD_KEY, *(["received_at"] if with_received else []), "value"]
    return records.select(*keep).distinct()


def _with_fields(df: DataFrame, col: str) -> DataFrame:
    f = split_click_fields(F.col(col))
    return df.select("*", f["reason"].alias("_reason"), f["ms"].alias("_ms"),
                     f["f2"].alias("_f2"), f["f3"].alias("_f3"),
                     f["f4"].alias("_f4"), f["f5"].alias("_f5"))


def _typed_click(second_field: str) -> list:
    return [
        F.timestamp_millis("_ms").alias("ts"), epoch_ms_day(F.col("_ms")).alias("day"),
        F.col("_f2").alias(second_field), F.col("_f3").alias("city"),
        F.col("_f4").alias("user_id"), F.col("_f5").alias("ad_id"),
    ]


def parse_click_records(records: DataFrame, deduplicate: bool = True,
                        with_received: bool = True) -> DataFrame:
    """Typed clicks from topic records; one row per record with a valid value.

    ``with_received=False`` leaves out the broker time, for totals that do
    not need it (the scan and the de-duplication then skip that column).
    """
    src = dedup_records(records, with_received) if deduplicate else records
    received = ["received_at"] if with_received else []
    return (
        _with_fields(src, "value").where(F.col("_reason").isNull())
        .select(*RECORD_KEY, *received, *_typed_click("area"))
    )


def click_record_rejects(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Records whose value does not parse: 'null', 'empty', 'short', 'bad_time', 'bad_field'."""
    src = dedup_records(records, with_received=False) if deduplicate else records
    return (
        _with_fields(src, "value").where(F.col("_reason").isNotNull())
        .select(*RECORD_KEY, "value", F.col("_reason").alias("reason"))
    )


def _single_blanks(text: F.Column) -> F.Column:
    return F.regexp_replace(strip_ws(text), r"\s+", " ")


def recovered_click_records(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Typed clicks of rejected records whose value is sound but for its blanks.

    The words between the time and the two ids must be a city's area and name;
    the smallest city_id decides between several. Every place where they may
    end is looked up, as far as the longest city goes.
    """
    names = cities.select("city_id", "area", F.col("city_name").alias("city"), F.concat_ws(
        " ", _single_blanks(F.col("area")), _single_blanks(F.col("city_name"))).alias("place")).where(
        "area IS NOT NULL AND city_name IS NOT NULL")
    longest = names.agg(F.max(F.size(F.split("place", " ")))).first()[0] or 0
    rejects = _with_fields(dedup_records(records), "value").where(
        F.col("_reason").isNotNull()).withColumn("words", F.split(_single_blanks(F.col("value")), " "))
    ends = F.sequence(F.lit(1), F.least(F.size("words") - 3, F.lit(longest)))
    tries = rejects.where((F.size("words") > 3) & (F.lit(longest) > 0)).select(
        *RECORD_KEY, "received_at", "words", F.explode(ends).alias("n"))
    told = tries.select(*RECORD_KEY, "received_at", F.array_join(F.slice("words", F.lit(2), F.col("n")), " ").alias("place"),
                        F.concat_ws(" ", F.get("words", F.lit(0)), F.lit("-"), F.lit("-"), F.get("words", F.col("n") + 1),
                                    F.get("words", F.col("n") + 2)).alias("rest"))
    sound = _with_fields(told.join(small_side(names), "place"), "rest").where(F.col("_reason").isNull())
    city = F.min(F.struct("city_id", "area", "city", "_ms", "_f4", "_f5")).alias("c")
    found = sound.groupBy(*RECORD_KEY, "received_at").agg(city).select(
        *RECORD_KEY, "received_at", F.col("c._ms").alias("_ms"), F.col("c.area").alias("_f2"), F.col("c.city").alias("_f3"),
        F.col("c._f4").alias("_f4"), F.col("c._f5").alias("_f5"))
    return found.select(*RECORD_KEY, "received_at", *_typed_click("area"))


def _log_reason() -> F.Column:
    trimmed = strip_ws(F.col("line"))
    return (
        F.when(F.col("line").isNull() | (trimmed == ""), F.lit("empty"))
        .when(trimmed.startswith("#"), F.lit("comment"))
        .otherwise(F.col("_reason"))
    )


def parse_click_log(lines: DataFrame) -> DataFrame:
    """Typed clicks from log lines (province in the second field); repeats kept."""
    return (
        _with_fields(lines, "line").where(_log_reason().isNull())
        .select(*_typed_click("province"))
    )


def click_log_rejects(lines: DataFrame) -> DataFrame:
    """Log lines that do not parse: 'empty', 'comment', 'short', 'bad_time', 'bad_field'."""
    return (
        _with_fields(lines, "line").select("line", _log_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def render_click_lines(clicks: DataFrame) -> DataFrame:
    """The five-field text line of each click, keyed by its record position.

    Rows with a null field are left out: ``concat_ws`` would skip the null
    and shift the remaining fields.
    """
    parts = [F.unix_millis("ts").cast("string"), F.col("area"), F.col("city"),
             F.col("user_id"), F.col("ad_id")]
    complete = F.lit(True)
    for p in parts:
        complete = complete & p.isNotNull()
    return clicks.where(complete).select(*RECORD_KEY, F.concat_ws(" ", *parts).alias("line"))


# The same results stated in DuckDB SQL, checked by the tests.
_FIELDS_SQL = r"""
t AS (SELECT *, regexp_replace({col}, '^\s+|\s+$', '', 'g') AS txt FROM {src}),
f AS (SELECT *, string_split(txt, ' ') AS fs FROM t),
c AS (
  SELECT *, CASE WHEN {col} IS NULL THEN 'null' WHEN txt = '' THEN 'empty' {extra}
                 WHEN len(fs) < 5 THEN 'short'
                 WHEN NOT regexp_full_match(fs[1], '[0-9]+') OR TRY_CAST(fs[1] AS BIGINT) IS NULL
                      THEN 'bad_time'
                 WHEN fs[2] = '' OR fs[3] = '' OR NOT regexp_full_match(fs[4], '[0-9]+')
                      OR NOT regexp_full_match(fs[5], '[0-9]+') THEN 'bad_field' END AS reason
  FROM f
)"""

RECORDS_SQL_PREFIX = "WITH dedup AS (SELECT * FROM (SELECT *, row_number() OVER " \
    "(PARTITION BY kafka_partition, kafka_offset) AS copy_no FROM ad_click_records) WHERE copy_no = 1),\n" \
    + _FIELDS_SQL.format(col="value", src="dedup", extra="") + """,
clicks AS (
  SELECT kafka_partition, kafka_offset, received_at,
         timezone('UTC', epoch_ms(CAST(fs[1] AS BIGINT))) AS ts,
         CAST(epoch_ms(CAST(fs[1] AS BIGINT)) AS DATE) AS day,
         fs[2] AS area, fs[3] AS city, fs[4] AS user_id, fs[5] AS ad_id
  FROM c WHERE reason IS NULL
)"""


CLICKS_CTE = RECORDS_SQL_PREFIX.removeprefix("WITH ")


def with_clicks(sql: str) -> str:
    """Prefix a DuckDB query with the parsed ``clicks`` of the records."""
    return f"{RECORDS_SQL_PREFIX}\n{sql}"


CLICK_RECORDS_PARSED_SQL = with_clicks("SELECT * FROM clicks")

CLICK_RECORDS_REJECTS_SQL = with_clicks(
    "SELECT kafka_partition, kafka_offset, value, reason FROM c WHERE reason IS NOT NULL")

LOG_SQL_PREFIX = "WITH " + _FIELDS_SQL.format(
    col="line", src="ad_click_log", extra="WHEN starts_with(txt, '#') THEN 'comment'").strip()

CLICK_LOG_PARSED_SQL = LOG_SQL_PREFIX + """
SELECT timezone('UTC', epoch_ms(CAST(fs[1] AS BIGINT))) AS ts,
       CAST(epoch_ms(CAST(fs[1] AS BIGINT)) AS DATE) AS day,
       fs[2] AS province, fs[3] AS city, fs[4] AS user_id, fs[5] AS ad_id
FROM c WHERE reason IS NULL
"""

CLICK_LOG_REJECTS_SQL = LOG_SQL_PREFIX + "\nSELECT line, reason FROM c WHERE reason IS NOT NULL"

CLICK_LINES_RENDER_SQL = with_clicks("""
SELECT kafka_partition, kafka_offset,
       concat_ws(' ', CAST(epoch_ms(ts) AS VARCHAR), area, city, user_id, ad_id) AS line
FROM clicks
""")

RECOVERED_CLICK_RECORDS_SQL = RECORDS_SQL_PREFIX + r"""
, sound AS (SELECT *, regexp_replace(txt, '\s+', ' ', 'g') AS v FROM c WHERE reason IS NOT NULL)
, places AS (SELECT *, regexp_replace(regexp_replace(area || ' ' || city_name, '\s+', ' ', 'g'), '^ | $', '', 'g') AS place FROM city_info)
, fit AS (
  SELECT s.*, p.area, p.city_name, substr(v, instr(v, ' ') + length(place) + 2) AS ids,
         row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY city_id) AS n
  FROM sound s, places p
  WHERE regexp_full_match(v, '[0-9]+ ' || regexp_escape(place) || ' [0-9]+ [0-9]+( .*)?')
)
SELECT kafka_partition, kafka_offset, received_at, timezone('UTC', epoch_ms(CAST(split_part(v, ' ', 1) AS BIGINT))) AS ts,
       CAST(epoch_ms(CAST(split_part(v, ' ', 1) AS BIGINT)) AS DATE) AS day, area, city_name AS city,
       split_part(ids, ' ', 1) AS user_id, split_part(ids, ' ', 2) AS ad_id
FROM fit WHERE n = 1
"""
