import threading

import pytest

from questlog.plans import compaction as C
from questlog.plans import landing as L
from questlog.sources.tables import event_log


def rows(table):
    return sorted(map(str, table.collect()))


def stop_after_merging(files_of):
    """``files_of`` until it is asked about merged rows, which are then written but not listed yet."""

    def stop(frame):
        if "/rows-" in frame.inputFiles()[0]:
            raise KeyboardInterrupt
        return files_of(frame)

    return stop


def test_large_files_are_kept(spark, odd, scratch):
    L.backfill(event_log(spark, odd), scratch, ("default",))
    landed = L.read_landed(spark, scratch, "default")
    landed.repartition(4).write.mode("overwrite").parquet(f"{scratch}/again/default")
    before = {r.path for r in C.table_files(spark, f"{scratch}/again", "default").collect()}
    C.compact(spark, f"{scratch}/again", "default", merged_bytes=1000)
    assert {r.path for r in C.table_files(spark, f"{scratch}/again", "default").collect()} == before and len(before) == 4


def test_outputs_are_worked_on_at_the_same_time(spark):
    all_there = threading.Barrier(3, timeout=60)
    assert C.for_each_output(spark, lambda target: (all_there.wait() >= 0, target), ("a", "b", "c")) == [(True, t) for t in "abc"]
