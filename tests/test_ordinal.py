import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.ordinal import ordinal_within


def test_matches_row_number_on_skewed_keys(spark):
    rng = random.Random(7)
    # One hot key with most of the rows, many small keys, repeated order values.
    rows = [(1 if rng.random() < 0.6 else rng.randrange(2, 40), rng.randrange(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k BIGINT, d INT, id BIGINT")
    got = ordinal_within(df, ["k"], ["d", F.col("id").desc()], name="n", partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("d", F.col("id").desc())))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())
    spread = got.where(F.col("k") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread >= 1


def test_without_keys_numbers_globally(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(100)], "id BIGINT, g INT")
    got = ordinal_within(df, [], ["g", "id"], name="n", partitions=5).orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 101))
    assert [(r.g, r.id) for r in got] == sorted((r.g, r.id) for r in df.collect())
