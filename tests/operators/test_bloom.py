from pyspark.sql.functions import col, explode

from kerbstone.operators.bloom import FILTER_BYTES_SETTING, BloomFilter
from kerbstone.operators.execution import checkpoint_with_stats
from kerbstone.operators.joins import anti_join_keys
from tests.support.settings import override_spark_conf


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = col("id")
    candidates_df, _ = BloomFilter.of(spark.range(10_000), key, 10_000).split(
        spark.range(200_000), key
    )
    assert candidates_df.where("id < 10000").count() == 10_000
    assert candidates_df.where("id >= 10000").count() < 1_000


def test_saturated_filter_respects_size_limit_and_anti_join_stays_exact(
    spark, nothing_is_small
):
    keys_df = spark.range(0, 30_000, 3)
    with override_spark_conf(spark, {FILTER_BYTES_SETTING: "1024"}):
        assert (
            BloomFilter.of(keys_df, col("id"), 10_000)
            .words.select(explode("_words"))
            .count()
            == 128
        )
        unmatched_df = anti_join_keys(
            spark.range(30_000), checkpoint_with_stats(keys_df), "id"
        )
    assert unmatched_df.count() == unmatched_df.where("id % 3 > 0").count() == 20_000
