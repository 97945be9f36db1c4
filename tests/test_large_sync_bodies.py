"""Sync bodies above the size limit of a single VARIANT, and malformed ones."""

from pyspark.sql import functions as F

from syncwell.operators.capture import flatten_sync


def test_body_of_150_megabytes(spark):
    # Made-up records of about 1 kB.
    n = 150_000
    record = lambda i: F.concat(F.lit('{"id":"12x'), i.cast("string"), F.lit('","t":"' + "x" * 1000 + '"}'))
    records = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(n)), record), ",")
    body = F.concat(F.lit('{"updated":['), records, F.lit('],"deleted":["12x0"]}'))
    rows = flatten_sync(spark.range(1).select(F.col("id").alias("poll_id"), F.lit(0).alias("polled_at"), body.alias("body")))
    got = rows.groupBy("operation").agg(F.count_distinct("id").alias("n"), F.max("pos").alias("last")).collect()
    assert {tuple(r) for r in got} == {("update", n, n - 1), ("delete", 1, 0)}


def test_only_complete_objects_give_entries(spark):
    # Made-up bodies; all but the first three are deliberately malformed or no objects.
    good = '{"updated":[{"id":"1x1","n":1.50},{"id":2},"1x3",null],"deleted":["1x4",5]}'
    bodies = [good, '{"updated":{"id":"1x1"},"deleted":["1x4"]}', '{"updated":null}', good + " junk", good + "," + good,
              good + "],[1", "[" + good + "]", good[:-1], "{'deleted':['1x4']}", '{"deleted":["1x4"],"n":NaN}', '"a"', "", None]
    rows = spark.createDataFrame([(i, 0, b) for i, b in enumerate(bodies)], "poll_id int, polled_at int, body string")
    got = [(r.poll_id, r.phase, r.pos, r.id) for r in flatten_sync(rows).orderBy("poll_id", "phase", "pos").collect()]
    assert got == [(0, 0, 0, "1x1"), (0, 1, 0, "1x4"), (1, 1, 0, "1x4")]
