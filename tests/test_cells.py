"""The versioned cell table on a small student table built in the test."""

import pytest

from linkrank.operators import cells as C

STUDENTS = [
    ("1", "info:name", 1, "ada"), ("1", "info:gender", 1, "F"), ("1", "info:age", 1, "23"),
    ("1", "info:age", 5, "24"), ("1", "info:age", 9, "25"), ("10", "info:name", 2, "bo"), ("2", "info:name", 7, "ada"),
]


@pytest.fixture(scope="module")
def versions(spark):
    puts = spark.createDataFrame(STUDENTS, "row_key string, column_name string, ts bigint, value string")
    return C.split_puts(puts)[0]


def test_newest_and_scan(versions):
    latest = {(r["row_key"], r["qualifier"]): r["value"] for r in C.newest(versions).collect()}
    assert len(latest) == 5 and latest[("1", "age")] == "25"
    rows = {r["row_key"]: r.asDict() for r in C.scan_rows(versions, "info", ["name", "gender", "age"]).collect()}
    assert len(rows) == 3 and rows["1"]["age"] == "25" and rows["10"]["gender"] is None


def test_range_retention_expiry_index(versions):
    assert sorted({r["row_key"] for r in C.scan_range(versions, "1", "2").collect()}) == ["1", "10"]
    kept = C.retain_versions(versions, 2).collect()
    assert len(kept) == 6 and ("1", "age", 1) not in {(r["row_key"], r["qualifier"], r["ts"]) for r in kept}
    assert C.expire(versions, 10, 5).count() == 3
    index = {r["value"]: r["row_keys"] for r in C.index_by_value(versions, "info", "name").collect()}
    assert index == {"ada": ["1", "2"], "bo": ["10"]}


def test_quarantine_reasons_and_ties(spark):
    puts = spark.createDataFrame(
        [("1", "age", 1, "x"), ("1", "a:b:c", 1, "x"), ("1", ":q", 1, "x"), ("1", "info:", 1, "x"),
         ("1", "Info:name", 1, "x"), ("1", "info:Age", 3, None), ("1", "info:Age", 3, "b"), ("1", "info:Age", 3, "a"),
         ("1", "info:Age", 3, "a")],
        "row_key string, column_name string, ts bigint, value string",
    )
    good, bad = C.split_puts(puts)
    assert sorted(r["reason"] for r in bad.collect()) == ["empty_family", "empty_qualifier", "extra_colon", "no_colon"]
    assert good.count() == 4
    newest = {r["qualifier"]: r["value"] for r in C.newest(good).collect()}
    assert newest == {"name": "x", "Age": "b"}
