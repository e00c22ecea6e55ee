"""Parse text lines of earlier CSV exports of the hourly air table.

Each line is parsed with built-in expressions only: a quote-aware field count, then
``from_csv`` into strings, then strict per-field patterns.  Lines that fail are kept
aside with a reason instead of being dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.feeds import AIR_HOURLY_SCHEMA, AIR_MEASURES
from envseries.session import work_table
from envseries.sinks.writers import replace_table
from envseries.sources.tables import read_table

HEADER = ",".join(AIR_HOURLY_SCHEMA.fieldNames())
N_FIELDS = len(AIR_HOURLY_SCHEMA.fieldNames())
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00$"
LOAD_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$"
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


@dataclass
class ParsedLines:
    rows: DataFrame
    quarantine: DataFrame


def _field_count(line: F.Column) -> F.Column:
    unquoted = F.regexp_replace(line, r'"([^"]|"")*"', "q")
    return F.size(F.split(unquoted, ",", -1))


def _measure(s: F.Column) -> tuple[F.Column, F.Column]:
    """(value, ok) for one measure field: empty is null, 'nan' in any case is NaN."""
    is_nan = F.lower(s) == "nan"
    is_num = s.rlike(NUMBER_PATTERN)
    value = (F.when(s.isNull() | (s == ""), F.lit(None).cast("double"))
             .when(is_nan, F.lit(float("nan")))
             .when(is_num, s.try_cast("double")))
    ok = s.isNull() | (s == "") | is_nan | (is_num & value.isNotNull())
    return value, ok


def parse_lines(lines: DataFrame) -> ParsedLines:
    """Rows of 17 well-formed fields, typed as the hourly air table, and the rest with a reason."""
    names = AIR_HOURLY_SCHEMA.fieldNames()
    body = lines.filter((F.col("line") != HEADER) & (F.col("line") != ""))
    ddl = ", ".join(f"`f{i}` STRING" for i in range(N_FIELDS))
    parsed = body.withColumn("_n", _field_count(F.col("line"))).withColumn(
        "_f", F.explode(F.array(F.from_csv(F.col("line"), ddl, {"escape": '"', "nullValue": "\u0000"}))))
    f = {name: F.col(f"_f.f{i}") for i, name in enumerate(names)}
    date_ok = f["date"].rlike(DATE_PATTERN)
    date = F.when(date_ok, F.substring(f["date"], 1, 19).try_cast("timestamp_ntz"))
    load_ok = f["current_datetime"].rlike(LOAD_TIME_PATTERN)
    load = F.when(load_ok, f["current_datetime"].try_cast("timestamp_ntz"))
    day_ok = f["event_date"].rlike(DAY_PATTERN)
    day = F.when(day_ok, f["event_date"].try_cast("date"))
    measures = {m: _measure(f[m]) for m in AIR_MEASURES}
    all_ok = reduce(lambda a, b: a & b, [F.coalesce(ok, F.lit(False)) for _, ok in measures.values()])
    reason = (F.when(F.col("_n") != N_FIELDS, "field_count")
              .when(date.isNull(), "bad_date")
              .when(load.isNull(), "bad_current_datetime")
              .when(day.isNull(), "bad_event_date")
              .when(~all_ok, "bad_measure"))
    city = F.when(f["city"].isNull() | (f["city"] == ""), F.lit(None).cast("string")).otherwise(f["city"])
    judged = parsed.select(
        "object_key", "line_number", "line", reason.alias("reason"), date.alias("date"),
        *[measures[m][0].alias(m) for m in AIR_MEASURES], city.alias("city"),
        load.alias("current_datetime"), day.alias("event_date"))
    rows = judged.filter(F.col("reason").isNull()).select("object_key", "line_number", *names)
    quarantine = judged.filter(F.col("reason").isNotNull()).select("object_key", "line_number", "line", "reason")
    return ParsedLines(rows, quarantine)


def scan_csv_exports(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the stored CSV export lines; unparsable lines go to a table of their own, with a reason."""
    parsed = parse_lines(read_table(spark, base, "csv_lines"))
    replace_table(parsed.quarantine, work_table(spark, "csv_quarantine"))
    return parsed.rows
