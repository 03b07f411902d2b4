"""Column expressions and keyed operators on small hand-built inputs."""

import pytest
from pyspark.sql import functions as F

from helpers import inlink_frame, inlink_graph
from linkrank.functions.text import parse_int64, percent, percent_label, report_line, space_words, tokens
from linkrank.operators import keyed as K
from linkrank.sources import files
from linkrank.sources.inlinks import line_audit


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).collect()[0]["x"]


def test_tokens_and_space_words(spark):
    assert one(spark, tokens("s"), "\ta  b ") == ["a", "b"]
    assert one(spark, space_words("s"), "\ta  b ") == ["\ta", "", "b", ""]
    assert one(spark, tokens("s"), "") == []
    assert one(spark, space_words("s"), "") == [""]
    assert one(spark, tokens("s"), "x y\u001cz　w\r") == ["x", "y", "z", "w"]


@pytest.mark.parametrize("text,value", [
    (" 42 ", 42), ("+7", 7), ("-0012", -12), ("9223372036854775807", 9223372036854775807),
    ("-9223372036854775808", -9223372036854775808), ("9223372036854775808", None), ("12.5", None),
    ("1e3", None), ("1,000", None), ("n/a", None), ("", None), ("１", None), ("5\r", 5), ("\t-3\t", -3),
])
def test_parse_int64(spark, text, value):
    assert one(spark, parse_int64("s"), text) == value


def test_bucket_of_negative_key(spark):
    assert one(spark, F.pmod(F.col("v"), F.lit(10)), -3, "v bigint") == 7


@pytest.mark.parametrize("rank,pct,label", [
    (0.175438596491, 17.54, "17.54%"), (0.25, 25.0, "25.0%"), (0.005, 0.5, "0.5%"), (0.2277623884, 22.78, "22.78%"),
])
def test_percent_labels(spark, rank, pct, label):
    assert one(spark, percent("v"), rank, "v double") == pct
    assert one(spark, percent_label(percent("v")), rank, "v double") == label


def test_report_line_pads_without_cutting(spark):
    df = spark.createDataFrame([(3, "WQ00-K0-0", 0.5), (12, "A-VERY-LONG-PAGE-NAME", 0.25)], "p int, n string, r double")
    lines = [r[0] for r in df.select(report_line("p", "n", "r")).collect()]
    assert lines == [" 3: WQ00-K0-0   , 0.500000000000", "12: A-VERY-LONG-PAGE-NAME, 0.250000000000"]


def test_collection_exercises(spark):
    # The word list of the classic RDD exercise.
    words = spark.createDataFrame(
        [(w,) for w in ["scala", "java", "hadoop", "spark", "akka", "spark vs hadoop", "pyspark", "pyspark and spark"]],
        "value string",
    )
    assert K.count_rows(words).collect()[0][0] == 8
    assert K.filter_contains(words, "value", "spark").count() == 4
    assert K.filter_prefix(words, "value", "s").count() == 3
    nums = spark.range(1, 6).withColumnRenamed("id", "value")
    assert K.reduce_all(nums, F.sum("value")).collect()[0][0] == 15
    left = spark.createDataFrame([("spark", 1), ("hadoop", 4)], "key string, v long")
    right = spark.createDataFrame([("spark", 2), ("hadoop", 5)], "key string, w long")
    assert sorted(tuple(r) for r in K.join_by_key(left, right, "key").collect()) == [("hadoop", 4, 5), ("spark", 1, 2)]
    sales = spark.createDataFrame([("a", 2), ("a", 5), ("b", 4)], "key string, value long")
    assert {r[0]: r[1] for r in K.mean_by_key(sales, "key", "value").collect()} == {"a": 3.5, "b": 4.0}
    doubled = K.take(K.project(spark.range(1000), value=F.col("id") * 2), 10, ["value"])
    assert [r[0] for r in doubled.collect()] == list(range(0, 20, 2))
    totals = spark.createDataFrame([(v,) for v in (20, 30, 40, 50)], "value long")
    observed, obs = K.observe_totals(totals, "value", 10)
    observed.write.format("noop").mode("overwrite").save()
    assert (int(obs.get["total"]), obs.get["value_count"]) == (150, 4)


def test_lookup_keeps_every_row(spark):
    lookup = spark.createDataFrame(list(enumerate(["scala", "java", "hadoop", "spark", "akka"])), "key long, name string")
    keys = spark.createDataFrame([(2,), (9,), (None,), (2,)], "key long")
    got = sorted((r["key"] if r["key"] is not None else -1, r["name"] or "") for r in K.broadcast_lookup(keys, lookup, "key").collect())
    assert got == [(-1, ""), (2, "hadoop"), (2, "hadoop"), (9, "")]


def test_ranked_positions_are_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("v"), F.col("id").alias("id"))
    ranked = K.ranked_positions(df, [F.asc("v"), F.asc("id")], start=0)
    rows = ranked.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(5000))
    assert [(r["v"], r["id"]) for r in rows] == sorted((r["v"], r["id"]) for r in rows)


def test_inlink_parsing_and_audit(spark):
    # Invented dump lines: blank, tab-separated, no-break space, a lone token, a repeated source and a copy.
    lines = ["T1 s1 s1", "", "   ", "T2\ts1 T1\r", "LONE", "T1 s1 s1", "t1 T1"]
    g = inlink_graph(spark, lines)
    assert sorted(r["id"] for r in g.vertices.collect()) == ["LONE", "T1", "T2", "s1", "t1"]
    audit = line_audit(inlink_frame(spark, lines)).collect()[0].asDict()
    assert audit == dict(lines=7, blank_lines=2, lone_lines=1, edges=7, self_loops=0, repeated_edges=3,
                         vertices=5, dangling=3, no_inlink=2)


def test_text_round_trip_and_buckets(spark, tmp_path):
    df = spark.createDataFrame([(str(i),) for i in range(100)], "value string")
    files.write_lines(df, str(tmp_path / "lines"), 8)
    assert len(list((tmp_path / "lines").glob("part-*"))) == 8
    assert sorted(r[0] for r in files.read_lines(spark, str(tmp_path / "lines")).collect()) == sorted(str(i) for i in range(100))
    nums = spark.createDataFrame([(v,) for v in (-3, 13, 20, -20, 7)], "value long")
    files.write_buckets(nums, F.pmod("value", F.lit(10)).cast("int"), "value", str(tmp_path / "b"))
    back = sorted((r["bucket"], int(r["value"])) for r in files.read_buckets(spark, str(tmp_path / "b")).collect())
    assert back == [(0, -20), (0, 20), (3, 13), (7, -3), (7, 7)]
    assert sorted(p.name for p in (tmp_path / "b").iterdir() if p.is_dir()) == ["bucket=0", "bucket=3", "bucket=7"]
