"""Tables kept current over several Python processes, each with a catalog of its own."""

import json
import subprocess
import sys

START = """
import sys, json, datetime
from tabulon.session import build_session
work, step = sys.argv[1], int(sys.argv[2])
spark = build_session(master="local[2]", conf={
    "spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": work + "/checkpoints",
    "spark.sql.warehouse.dir": f"{work}/warehouse{step}"})
"""

# The staff lines are made up for the test.
INGEST = START + """
import os
from tabulon.streaming.ingest import ingest_people_files
os.makedirs(work + "/landing", exist_ok=True)
if step < 3:
    with open(f"{work}/landing/staff{step}.csv", "w") as f:
        f.write("file_name,line_no,first_name,last_name,gender,department,salary,country\\n")
        for line in (2, 3):
            f.write(f"staff{step}.csv,{line},Ann,Lee,Female,Sales,{line}000,Peru\\n")
table = ingest_people_files(spark, work + "/landing/*.csv", "staff", "staff_bad", work + "/tables",
                            work + "/stream")
rows = table.select("id", "file_name", "line_no").orderBy("id").collect()
print("RESULT", json.dumps(list(map(list, rows))))
"""

TOTALS = INGEST.replace("streaming.ingest import ingest_people_files",
                        "streaming.aggregates import stream_country_pairs").split("table = ")[0] + """
pairs = stream_country_pairs(spark, work + "/landing/*.csv", "pairs", work + "/tables", work + "/stream")
print("RESULT", json.dumps([r[0] for r in pairs.collect()]))
"""

CHANGES = START + """
from tabulon.plans.changes import Snapshot
source = spark.createDataFrame([(i, f"n{i}") for i in range(1, 6)], "id long, name string")
snap = Snapshot(spark, "staff", work + "/tables", ["name"])
snap.open(source)
if step < 3:
    day = datetime.datetime(2025, 1, step)
    snap.apply(source, spark.createDataFrame([(step, step, "U", day, f"changed{step}")],
        "change_id long, person_id long, op string, changed_at timestamp, name string"), "person_id")
print("RESULT", json.dumps(sorted(map(list, snap.visible().collect()))))
"""


def run(script, work, step):
    done = subprocess.run([sys.executable, "-c", script, str(work), str(step)], text=True,
                          capture_output=True, timeout=300)
    found = [x for x in done.stdout.splitlines() if x.startswith("RESULT ")]
    assert found, done.stderr[-2000:]
    return json.loads(found[0][7:])


def test_changes_survive_a_new_process(tmp_path):
    want = [[1, "changed1"], [2, "n2"], [3, "n3"], [4, "n4"], [5, "n5"]]
    assert run(CHANGES, tmp_path, 1) == want
    want[1][1] = "changed2"
    assert run(CHANGES, tmp_path, 2) == want
    assert run(CHANGES, tmp_path, 3) == want


def test_staff_ids_go_on_in_a_new_process(tmp_path):
    first = [[1, "staff1.csv", 2], [2, "staff1.csv", 3]]
    both = first + [[3, "staff2.csv", 2], [4, "staff2.csv", 3]]
    assert run(INGEST, tmp_path, 1) == first
    assert run(INGEST, tmp_path, 2) == both
    assert run(INGEST, tmp_path, 3) == both
