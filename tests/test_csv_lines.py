"""The CSV line parser against a plain Python parser of the same rules."""

import csv
import datetime as dt
import math
import os
import re

from envseries.feeds import CSV_LINES_SCHEMA
from envseries.sources import csv_exports
from envseries.sources.tables import read_table

NUM = re.compile(csv_exports.NUMBER_PATTERN)


def _expected(rows):
    out = {}
    for key, number, line in rows:
        if line == csv_exports.HEADER or line == "":
            continue
        fields = next(csv.reader([line], quotechar='"', doublequote=True))
        if len(fields) != 17:
            continue
        try:
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00", fields[0]):
                continue
            date = dt.datetime.strptime(fields[0][:19], "%Y-%m-%d %H:%M:%S")
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}", fields[15]):
                continue
            load = dt.datetime.strptime(fields[15], "%Y-%m-%d %H:%M:%S.%f")
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", fields[16]):
                continue
            day = dt.date.fromisoformat(fields[16])
        except ValueError:
            continue
        values = []
        for f in fields[1:14]:
            if f == "":
                values.append(None)
            elif f.lower() == "nan":
                values.append("NaN")
            elif NUM.match(f):
                values.append(float(f))
            else:
                break
        if len(values) != 13:
            continue
        out[(key, number)] = (date, *values, fields[14] or None, load, day)
    return out


def _canon(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def test_parser_matches_plain_python(spark, odd):
    lines = read_table(spark, odd, "csv_lines")
    expected = _expected([(r.object_key, r.line_number, r.line) for r in lines.collect()])
    parsed = csv_exports.parse_lines(lines)
    got = {(r.object_key, r.line_number): tuple(_canon(x) for x in r[2:]) for r in parsed.rows.collect()}
    assert got == expected
    quarantined = parsed.quarantine.count()
    content = lines.filter("line != '' AND line != '%s'" % csv_exports.HEADER).count()
    assert quarantined + len(got) == content


def test_hand_made_lines(spark):
    header = csv_exports.HEADER
    good = '2024-01-01 05:00:00+00:00,1.5,,nan,NaN,2,3,4,5,6,7,8,9,10,"Bilbao, Norte",2024-04-01 06:00:00.123456,2024-01-01'
    # Made-up export lines: valid, repeated, malformed and a mid-file header.
    rows = [("o", 1, header), ("o", 2, good), ("o", 3, good), ("o", 4, ""), ("o", 5, header),
            ("o", 6, good.replace(",", ";")), ("o", 7, "n/a" + good[25:]), ("o", 8, good[:60])]
    lines = spark.createDataFrame(rows, CSV_LINES_SCHEMA)
    parsed = csv_exports.parse_lines(lines)
    got = {r.line_number: r for r in parsed.rows.collect()}
    assert set(got) == {2, 3}
    r = got[2]
    assert r.city == "Bilbao, Norte" and r.pm2_5 is None and math.isnan(r.dust) and r.pm10 == 1.5
    assert r.current_datetime == dt.datetime(2024, 4, 1, 6, 0, 0, 123456)
    reasons = {q.line_number: q.reason for q in parsed.quarantine.collect()}
    assert reasons == {6: "field_count", 7: "bad_date", 8: "field_count"}
    assert os.environ["TEST_DATA_DIR"]
