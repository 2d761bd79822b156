import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, repeat

from kerbstone.operators.execution import (
    checkpoint_with_stats,
    ensure_parallelism,
    checkpoint_to_parquet,
)
from kerbstone.operators.ordering import with_row_number
from kerbstone.operators.scratch import Scratch
from kerbstone.sources.paths import exists
from kerbstone.workspace import CHECKPOINT_SETTING, get_checkpoint_dir
from tests.support.settings import override_spark_conf


def fake_cluster_session(conf):
    """Return a minimal SparkSession stub that reports a YARN master."""
    context = SimpleNamespace(master="yarn", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert (
        get_checkpoint_dir(fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(fake_cluster_session({}))


def test_checkpoint_size_includes_string_data(spark):
    assert checkpoint_with_stats(spark.range(40)).is_small
    long_texts = checkpoint_with_stats(
        spark.range(40).select(repeat(lit("x"), 1 << 20).alias("text"))
    )
    assert long_texts.rows == 40
    assert not long_texts.is_small


@pytest.mark.parametrize(
    "keep",
    [checkpoint_to_parquet, lambda df: checkpoint_with_stats(df).frame],
    ids=["stash", "measure"],
)
def test_checkpoint_does_not_depend_on_source_or_executor_memory(spark, tmp_path, keep):
    spark.range(100).write.parquet(f"{tmp_path}/source")
    checkpointed_df = keep(spark.read.parquet(f"{tmp_path}/source"))
    shutil.rmtree(tmp_path / "source")
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert checkpointed_df.count() == 100


def test_task_retries_do_not_change_results(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = spark.range(0, 500, numPartitions=2).mapInArrow(fail_once, "id long")
    assert checkpoint_with_stats(flaky_df).rows == 500
    assert sorted(with_row_number(flaky_df, "number", ["id"]).collect()) == [
        (value, value + 1) for value in range(500)
    ]


def test_row_numbers_are_stable_when_shuffle_files_are_lost(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output while the job runs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.sparkContext._jsc.sc().env().executorId()
    df = (
        spark.range(0, 200_000, numPartitions=8)
        .selectExpr("id * 7919 % 200000 as value")
        .distinct()
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(with_row_number, df, "number", ["value"])
        for _ in range(3):
            wait([future], timeout=0.3)
            tracker.removeOutputsOnExecutor(executor_id)
    tracker.removeOutputsOnExecutor(executor_id)
    assert future.result().where("number = value + 1").count() == 200_000


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        scratch_df = scratch.table(spark.range(5))
        checkpointed_df = checkpoint_to_parquet(scratch_df)
        scratch_files = scratch_df.inputFiles()
    assert checkpointed_df.count() == 5 and not any(
        exists(spark, path) for path in scratch_files
    )


def test_small_checkpoint_writes_few_files_without_aqe(spark):
    cores = spark.sparkContext.defaultParallelism
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(5 * cores),
    }
    with override_spark_conf(spark, no_aqe_conf):
        counts_df = spark.range(5000).groupBy(expr("id % 2000 as key")).count()
        coalesced_df = checkpoint_to_parquet(counts_df)
        numbered_df = checkpoint_to_parquet(
            counts_df.withColumn("number", monotonically_increasing_id())
        )
    assert [len(df.inputFiles()) for df in (coalesced_df, numbered_df)] == [
        cores,
        5 * cores,
    ]
    assert coalesced_df.count() == 2000


def test_ensure_parallelism_skips_repartition_with_enough_partitions(spark):
    df = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df, ["id"]) is df
