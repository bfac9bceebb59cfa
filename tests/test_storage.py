"""CSV, numbering, partitioned folders, warehouse tables and JDBC, on small rows built here."""

import os
import re
import uuid

import pytest
from tabulon.session import fresh_dir
from tabulon.sources.warehouse import replace_table

# Made-up staff rows with odd text: accents, quotes, commas, a line break, NULLs, spaces.
ODD_PEOPLE = [
    (1, "Zoë", "O'Brien-Ångström", "Female", "R&D, Labs", 70000, "  Peru"),
    (2, 'Ann "AJ"', "", None, "HR", None, "Kenya "),
    (3, None, "Line\nBreak", "M", "", 0, None),
    (4, " lead", "trail ", "", "data science", 900000, "Brazil"),
]


def _write_lines(folder, name, header, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + "".join(line + "\n" for line in lines))
    return path


HEADER = "first_name,last_name,gender,department,salary,country"


def test_replace_table_switches_whole_versions(spark):
    name = f"snap_{uuid.uuid4().hex[:8]}"
    root = fresh_dir(spark, "snap")
    replace_table(spark, spark.range(3), name, root)
    old = spark.table(name)
    replace_table(spark, spark.table(name).union(spark.range(10, 15)), name, root)
    assert spark.table(name).count() == 8
    assert old.count() in (3, 8)


def test_snapshot_delta_folds_into_base_and_reruns_change_nothing(spark):
    import datetime

    from tabulon.plans.changes import Snapshot
    source = spark.createDataFrame([(i, f"n{i}") for i in range(1, 101)], "id long, name string")
    name = f"snap_{uuid.uuid4().hex[:8]}"
    snap = Snapshot(spark, name, fresh_dir(spark, "snapshot"), ["name"], buckets=8, compact_share=0.05)
    t0 = datetime.datetime(2025, 1, 1)

    def changes(rows):
        return spark.createDataFrame(rows, "change_id long, person_id long, op string, "
                                           "changed_at timestamp, name string")

    def apply(ch):
        snap.apply(source, ch, "person_id")

    apply(changes([(1, 5, "U", t0, "five"), (2, 200, "I", t0, "new")]))
    assert spark.table(f"{name}__delta").count() == 2
    assert spark.table(name).count() == 100
    apply(changes([(3, 7, "D", t0, None), (4, 8, "U", t0, "eight"), (5, 9, "U", t0, "nine"),
                   (6, 10, "U", t0, "ten")]))
    assert spark.table(f"{name}__delta").count() == 0
    want = {i: f"n{i}" for i in range(1, 101)} | {5: "five", 200: "new", 8: "eight", 9: "nine", 10: "ten"}
    del want[7]
    assert dict(map(tuple, snap.visible().collect())) == want
    apply(changes([(1, 5, "U", t0, "five"), (4, 8, "U", t0 - datetime.timedelta(days=1), "older")]))
    assert dict(map(tuple, snap.visible().collect())) == want
    base, delta = snap.open(source)
    one = changes([(9, 42, "U", t0, "x")])
    plan = snap.lookup_state(base, delta, one, "person_id")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*_bucket", plan), plan
