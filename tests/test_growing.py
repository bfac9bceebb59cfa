"""Tables fed file by file, their parts, and the removal of replaced versions.

All order and staff lines here are made up for the tests.
"""

import os
import uuid

import pyarrow.parquet as pq
import pytest

from tabulon.sources import warehouse
from tabulon.sources.commits import CommitLog
from tabulon.sources.warehouse import replace_table

ORDER_HEADER = ("file_name,line_no,received_at,customer_name,product_category,quantity,price_per_unit,"
                "order_date,country\n")
STAFF_HEADER = "file_name,line_no,first_name,last_name,gender,department,salary,country\n"


def land(folder, name, header, lines, second):
    folder.mkdir(exist_ok=True)
    path = folder / name
    path.write_text(header + "".join(x + "\n" for x in lines), encoding="utf-8")
    os.utime(path, (1_700_000_000 + second, 1_700_000_000 + second))


def order(file, line, name="A", quantity="2", price="1.50"):
    return f"{file},{line},2024-03-01T10:00:00.000000Z,{name},Books,{quantity},{price},2024-03-01,Peru"


def name_for(stem):
    return f"{stem}_{uuid.uuid4().hex[:8]}"


def parts_of(root, table):
    """Number of Parquet files in every part of a table that has rows."""
    return [len(files) for part in (root / table).iterdir() if (files := [
        f for f in part.glob("*.parquet") if pq.read_metadata(f).num_rows])]


def test_the_newest_record_is_read_in_one_job(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.commit({"n": "1"})
    group = name_for("reading")
    spark.sparkContext.setJobGroup(group, "")
    try:
        assert log.latest() == {"n": "1"}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == 1


def test_the_log_lists_only_its_newest_group(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tabulon.sources.commits.GROUP", 2)
    log = CommitLog(spark, str(tmp_path))
    for i in range(5):
        log.commit({"n": str(i), f"k{i}": "x"})
    assert len(log.latest()) == 6 and log.latest()["n"] == "4"
    listed, children = [], log._children
    monkeypatch.setattr(log, "_children", lambda folder: listed.append(folder) or children(folder))
    assert log.latest()["n"] == "4" and len(listed) == 2


def test_replaced_versions_are_removed_after_their_time(spark, tmp_path, monkeypatch):
    clock = [1000.0]
    monkeypatch.setattr(warehouse.time, "monotonic", lambda: clock[0])
    spark.conf.set(warehouse.KEEP_SECONDS, "60")
    try:
        name, root = name_for("kept"), str(tmp_path / "t")
        replace_table(spark, spark.range(5).toDF("id"), name, root)
        reader = spark.read.parquet(warehouse.location(spark, name))
        replace_table(spark, spark.range(6).toDF("id"), name, root)
        clock[0] += 59
        replace_table(spark, spark.range(7).toDF("id"), name, root)
        assert reader.count() == 5 and len(os.listdir(root)) == 3
        clock[0] += 2
        replace_table(spark, spark.range(8).toDF("id"), name, root)
        assert spark.table(name).count() == 8 and len(os.listdir(root)) == 3
        clock[0] += 100
        replace_table(spark, spark.range(9).toDF("id"), name, root)
        assert spark.table(name).count() == 9 and len(os.listdir(root)) == 2
    finally:
        spark.conf.unset(warehouse.KEEP_SECONDS)
