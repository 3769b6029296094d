"""Working files of a session."""

from pyspark.sql import functions as F

from kinword.session import RELEASE_SHUFFLES, cut_lineage


def test_a_cut_plan_can_be_run_again(spark):
    counted = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    want = sorted(counted.collect())
    cut = cut_lineage(counted)
    assert sorted(cut.collect()) == want
    assert sorted(cut.join(counted, ["k", "count"]).collect()) == want
    assert sorted(counted.collect()) == want
    assert spark.conf.get(RELEASE_SHUFFLES) == "false"
