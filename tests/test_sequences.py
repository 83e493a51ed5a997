import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from newsrank.operators.sequences import counted_with_next, max_before, number_within, previous_value, running_within


def skewed(spark, seed=7):
    rnd = random.Random(seed)
    # One key holds about a third of the rows.
    rows = [("hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 30)}", i, rnd.randint(0, 1000)) for i in range(3000)]
    return spark.createDataFrame(rows, "key string, t long, v long")


def test_number_within_equals_row_number(spark):
    df = skewed(spark)
    got = number_within(df, ["key"], [F.col("t").asc()], "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("t")))
    assert sorted(got.select("t", "n").collect()) == sorted(want.select("t", F.col("n").cast("long")).collect())


def test_previous_value_equals_lag(spark):
    df = skewed(spark)
    got = previous_value(df, ["key"], [F.col("t").desc()], "v", "p")
    want = df.withColumn("p", F.lag("v").over(Window.partitionBy("key").orderBy(F.col("t").desc())))
    assert sorted(got.select("t", "p").collect()) == sorted(want.select("t", "p").collect())


def test_running_max_and_sum(spark):
    df = skewed(spark)
    w = Window.partitionBy("key").orderBy("t")
    got = running_within(df, ["key"], [F.col("t").asc()], F.col("v"), "m", "max", inclusive=False)
    want = df.withColumn("m", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    assert sorted(got.select("t", "m").collect()) == sorted(want.select("t", "m").collect())
    got = running_within(df, ["key"], [F.col("t").asc()], F.col("v"), "s", "sum")
    want = df.withColumn("s", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(got.select("t", "s").collect()) == sorted(want.select("t", "s").collect())


def test_global_max_before(spark):
    df = skewed(spark)
    got = max_before(df, [F.col("t").asc()], "v", "m")
    rows = sorted(df.collect(), key=lambda r: r.t)
    best, expected = None, {}
    for r in rows:
        expected[r.t] = best
        best = r.v if best is None else max(best, r.v)
    assert {r.t: r.m for r in got.collect()} == expected


def test_counted_with_next_equals_windows(spark):
    # Null values and zero counts sit next to chunk boundaries of the hot key.
    df = skewed(spark).withColumn("v", F.when(F.col("t") % 7 == 0, F.lit(None)).otherwise(F.col("v"))).withColumn(
        "c", (F.col("t") % 3 != 0).cast("long")
    )
    got = counted_with_next(df, ["key"], [F.col("t").asc()], F.col("c"), "n", "v", "nv", ("v", "pv"))
    w = Window.partitionBy("key").orderBy("t")
    want = (
        df.withColumn("n", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nv", F.lead("v").over(w))
        .withColumn("pv", F.lag("v").over(w))
    )
    cols = ["t", "n", "nv", "pv"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    plain = counted_with_next(df, ["key"], [F.col("t").asc()], F.col("c"), "n", "v", "nv")
    assert "pv" not in plain.columns and plain.count() == df.count()


def test_chunks_agree_when_boundaries_are_sampled_from_few_rows(spark):
    """Every row keeps its place although each run of a range shuffle samples its own boundaries."""
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        rows = spark.range(0, 40_000, 1, 16).select(
            F.when(F.xxhash64("id") % 3 == 0, F.lit(0)).otherwise(F.pmod(F.xxhash64("id"), F.lit(500))).alias("g"),
            F.xxhash64(F.col("id"), F.lit("order")).alias("t"),
            F.col("id").alias("v"),
        )
        got = counted_with_next(rows, ["g"], [F.col("t")], F.lit(1), "n", "t", "nxt", ("v", "prev"))
        w = Window.partitionBy("g").orderBy("t")
        want = rows.select(
            "g", "t", "v", F.row_number().over(w).cast("long").alias("n"),
            F.lead("t").over(w).alias("nxt"), F.lag("v").over(w).alias("prev"),
        )
        columns = ["g", "t", "v", "n", "nxt", "prev"]
        assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.collect()))
        numbered = number_within(rows, ["g"], [F.col("t")]).select("v", "n")
        assert {tuple(r) for r in numbered.collect()} == {(r.v, r.n) for r in want.collect()}
    finally:
        spark.conf.set(setting, before)
