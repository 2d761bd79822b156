from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from kerbstone.operators.ordering import top_n_rows, with_row_number
from tests.support.settings import override_spark_conf


def test_row_numbering_splits_skewed_group_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "case id % 3 when 0 then 'hot' when 1 then string(id % 7) end as kind", "id"
    )
    order_by = [F.hash("id"), "id"]
    with override_spark_conf(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "12"},
    ):
        numbered_df = with_row_number(df, "number", order_by, ["kind"])
        assert (
            max(
                count
                for _, count in numbered_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 500
        )
    expected_df = df.withColumn(
        "number", row_number().over(Window.partitionBy("kind").orderBy(*order_by))
    )
    assert sorted(numbered_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_top_n_rows_are_ranked_in_sort_order(spark):
    assert top_n_rows(spark.range(100), 3, "place", [-col("id")]).collect() == [
        (1, 99),
        (2, 98),
        (3, 97),
    ]
    assert top_n_rows(spark.range(0), 3, "place", ["id"]).collect() == []
