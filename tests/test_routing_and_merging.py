"""Caller-supplied merges and routes, and distances in the link graph, against plain Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkrank.operators.merging import merge_by_key
from linkrank.plans import ranking
from linkrank.sources.files import write_routed
from test_brute_force import python_graph


def test_merge_equals_a_plain_fold(spark):
    rows = [(None if i % 7 == 0 else "hot" if i % 3 else f"k{i % 50}", i) for i in range(5000)]
    wanted = {}
    for key, value in rows:
        wanted[key] = wanted.get(key, 0) ^ value
    df = spark.createDataFrame(rows, "key string, value bigint").repartition(5)
    merged = merge_by_key(df, "key", "value", lambda a, b: a ^ b).collect()
    assert len(merged) == len(wanted) and {r["key"]: r["value"] for r in merged} == wanted
    assert merge_by_key(df.limit(0), "key", "value", max).collect() == []


def test_a_hot_key_sends_one_value_per_task(spark):
    calls = spark.sparkContext.accumulator(0)

    def add(a, b):
        calls.add(1)
        return a + b

    df = spark.range(0, 9000, numPartitions=3).select(F.lit("hot").alias("key"), F.col("id").alias("value"))
    plan = merge_by_key(df, "key", "value", add)
    assert [r["value"] for r in plan.collect()] == [sum(range(9000))]
    assert calls.value == 8999  # 2999 in each of three tasks, then two for their three values


def test_rows_lie_where_their_route_says(spark, tmp_path):
    df = spark.range(-50, 50).withColumn("text", F.lit("x"))
    write_routed(df, str(tmp_path / "routed"), F.col("id"), 10, files=2)
    stored = spark.read.parquet(str(tmp_path / "routed"))
    assert {(r["id"], r["partition"]) for r in stored.collect()} == {(i, i % 10) for i in range(-50, 50)}
    folders = list((tmp_path / "routed").glob("partition=*"))
    assert len(folders) == 10 and all(len(list(f.glob("*.parquet"))) <= 2 for f in folders)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_click_distance(spark, data_root, data):
    folder = f"{data_root}/{data}"
    index, edges = python_graph(folder)
    names = list(index)
    links, incoming = {}, Counter(names[b] for _, b in edges)
    for a, b in edges:
        links.setdefault(names[a], set()).add(names[b])
    home = min(names, key=lambda page: (-incoming[page], page))
    clicks, queue = {home: 0}, [home]
    for page in queue:
        for target in links.get(page, ()):
            if target not in clicks:
                clicks[target] = clicks[page] + 1
                queue.append(target)
    found = ranking.click_distance(spark, folder).collect()
    assert len(found) == len(names) and {r["page"]: r["clicks"] for r in found} == {page: clicks.get(page) for page in names}
