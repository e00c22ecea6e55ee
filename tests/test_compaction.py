"""Compacting a day-partitioned export."""

import pytest
from pyspark.sql import functions as F

from envseries.session import fresh_path
from envseries.sinks import compaction
from envseries.sinks.writers import export_partitioned_parquet, with_partition_dates
from envseries.sources.partitioned import EXPORT_SCHEMA
from envseries.sources.tables import read_table


def _export(spark, base):
    root = fresh_path(spark, "export")
    air = read_table(spark, base, "air_hourly")
    days = air.groupBy("event_date").count().orderBy(F.desc("count"), "event_date").limit(6).select("event_date")
    parts = air.join(days, "event_date", "left_semi").randomSplit([1.0, 1.0, 1.0], seed=5)
    for part in parts:
        export_partitioned_parquet(part, root)
    return root, parts[0]


def _rows(spark, root):
    return sorted(map(str, spark.read.schema(EXPORT_SCHEMA).parquet(root).select(*EXPORT_SCHEMA.fieldNames()).collect()))


def _files(spark, root):
    return {r[0] for r in spark.read.parquet(root).select("_metadata.file_path").distinct().collect()}


def test_each_day_becomes_one_file_and_settled_days_stay(spark, odd):
    root, part = _export(spark, odd)
    rows = _rows(spark, root)
    assert compaction.compact_days(spark, root)
    assert _rows(spark, root) == rows
    assert all(r["files"] == 1 for r in compaction.day_folders(spark, root).collect())
    files = _files(spark, root)
    assert compaction.compact_days(spark, root) == []
    assert _files(spark, root) == files

    day = part.select("event_date").first()[0]
    export_partitioned_parquet(part.filter(part["event_date"] == day), root)
    assert compaction.compact_days(spark, root) == [str(day)]
    assert len(_files(spark, root) - files) == 1


def test_large_days_keep_several_files(spark, odd):
    root, _ = _export(spark, odd)
    rows, before = _rows(spark, root), compaction.day_folders(spark, root)
    largest = before.orderBy("bytes", ascending=False).first()
    compaction.compact_days(spark, root, target_bytes=largest["bytes"] - 1)  # leaves room for one file more than the others
    assert _rows(spark, root) == rows
    after = {r["day"]: r["files"] for r in compaction.day_folders(spark, root).collect()}
    assert after[largest["day"]] <= largest["files"] and set(after.values()) <= {1, 2, largest["files"]}


def test_a_stopped_run_loses_and_doubles_nothing(spark, odd, monkeypatch):
    root, part = _export(spark, odd)
    rows, move = _rows(spark, root), compaction.move_path
    for stop in (1, 2, 3, 4):  # made up: the run ends before its n-th rename
        calls = []

        def stopped(*args):
            calls.append(args)
            if len(calls) == stop:
                raise OSError("stopped")
            move(*args)
        monkeypatch.setattr(compaction, "move_path", stopped)
        with pytest.raises(OSError):
            compaction.compact_days(spark, root)
        monkeypatch.undo()
        if stop == 2:  # rows that arrive for a day whose swap was not finished
            export_partitioned_parquet(part, root)
            rows = sorted(rows + _added(part))
        compaction.finish_swaps(spark, root)
        assert _rows(spark, root) == rows
    compaction.compact_days(spark, root)
    assert _rows(spark, root) == rows


def _added(part):
    return list(map(str, with_partition_dates(part).select(*EXPORT_SCHEMA.fieldNames()).collect()))


def test_nothing_to_compact(spark):
    assert compaction.compact_days(spark, fresh_path(spark, "missing")) == []
