"""The live top-k list after every batch of changes. Staff and changes are made up for the tests."""

import datetime
import random
import uuid

from tabulon.streaming.top import TopList

PEOPLE = "id long, name string, salary int"
CHANGES = "change_id long, person_id long, op string, changed_at timestamp, name string, salary int"


def test_list_is_right_after_every_batch(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    people = {i: (f"n{i}", rng.choice([None, *range(20)])) for i in range(60)}
    source = spark.createDataFrame([(i, *v) for i, v in people.items()], PEOPLE)
    table, filled = f"best_{uuid.uuid4().hex[:8]}", []
    best = TopList._best
    monkeypatch.setattr(TopList, "_best", lambda self, rows: filled.append(1) or best(self, rows))

    def current():
        ranked = sorted(people, key=lambda i: (people[i][1] is None, -(people[i][1] or 0), i))
        return [(i, *people[i]) for i in ranked[:5]]

    def listed():
        return sorted((tuple(r) for r in spark.table(table).collect()),
                      key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))

    versions, number = {}, 0
    for batch in range(6):
        # A new object each time, as after a restart. The fourth batch removes the whole reserve.
        top = TopList(spark, source, table, str(tmp_path), ["name", "salary"], "salary", k=5, reserve=12)
        assert listed() == current()
        gone = sorted(people, key=lambda i: -(people[i][1] or 0))[:15] if batch == 3 else []
        rows = []
        for i in gone or [rng.randrange(70) for _ in range(12)]:
            number += 1
            at = datetime.datetime(2025, 1, 1 + (batch if rng.random() < 0.8 or gone else 0), rng.randrange(24))
            op = "D" if gone or rng.random() < 0.3 else "U"
            value = (None, None) if op == "D" else (f"c{number}", rng.choice([None, *range(25)]))
            rows.append((number, i, op, at, *value))
            if (at, number) > versions.get(i, (datetime.datetime.min, 0)):
                versions[i] = at, number
                people.pop(i, None)
                if op != "D":
                    people[i] = value
        filled.clear()
        top.apply(spark.createDataFrame(rows + rows[:2], CHANGES), "person_id")
        assert listed() == current()
        assert batch != 3 or len(filled) == 2


def test_few_and_no_rows(spark, tmp_path):
    table = f"best_{uuid.uuid4().hex[:8]}"
    top = TopList(spark, spark.createDataFrame([], PEOPLE), table, str(tmp_path), ["name", "salary"], "salary")
    assert spark.table(table).count() == 0
    day = datetime.datetime(2025, 1, 1)
    top.apply(spark.createDataFrame([(1, 7, "I", day, "a", None), (2, 8, "I", day, "b", 3)], CHANGES), "person_id")
    assert sorted(r.id for r in spark.table(table).collect()) == [7, 8]
    top.apply(spark.createDataFrame([(3, 8, "D", day, None, None)], CHANGES), "person_id")
    assert [r.id for r in spark.table(table).collect()] == [7]
