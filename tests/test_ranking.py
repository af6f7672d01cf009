"""Running totals are the same however many ranges they are split into."""

from pyspark.sql import functions as F

from ovenbird.functions.ranking import prefix_sum


def test_null_groups_are_kept_with_any_number_of_ranges(spark):
    rows = spark.createDataFrame([(None, 1, 5), (None, 2, 6), (1, 3, 7)], "item long, place long, value long")
    totals = [
        sorted(prefix_sum(rows.withColumn("range", F.col("place") % n), ["item"], ["place"], "value", "before", "range", buckets=b).select("place", "before").collect())
        for n, b in ((1, 1), (1, None))
    ]
    split = prefix_sum(rows.withColumn("range", F.col("place")), ["item"], ["place"], "value", "before", "range").select("place", "before").collect()
    assert totals[0] == totals[1] == sorted(split) == [(1, 0), (2, 5), (3, 0)]
