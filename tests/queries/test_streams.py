import shutil

import pytest

from kerbstone.streaming import feed, monitors, preparation, sinks
from tests.support import made_up
from tests.support.compare import assert_matches_sql

STREAMS = [
    getattr(module, name)
    for module in (monitors, preparation)
    for name in module.__all__
]


def write_feed_file(data_dir, name, reports):
    made_up.write_table(
        data_dir / "accident_feed.parquet" / f"{name}.parquet", "accident_feed", reports
    )


def test_monthly_counts_apply_corrections_and_ignore_stale_reports(spark, tmp_path):
    def process_report(report_id, hours, **overrides):
        write_feed_file(
            tmp_path,
            str(report_id),
            [
                made_up.make_report(
                    report_id, hours, made_up.make_accident(1, **overrides)
                )
            ],
        )
        return monitors.stream_monthly_severity(
            spark, str(tmp_path), f"{tmp_path}/output"
        ).collect()

    assert process_report(5, 10) == [("2011-01", "Slight", 1, 1)]
    corrected_counts = [("2011-02", "Fatal", 1, 1)]
    assert (
        process_report(4, 20, accident_date="01/02/2011", accident_severity="Fatal")
        == corrected_counts
    )
    # A micro-batch depends only on the state of its own accidents and the previous batch's totals.
    shutil.rmtree(min((tmp_path / "output" / "table").iterdir()))
    assert sorted(path.name for path in (tmp_path / "output").iterdir()) == [
        "progress",
        "table",
    ]
    assert process_report(6, 15, accident_severity="Serious") == corrected_counts


def test_imputation_modes_are_not_recomputed_on_restart(spark, tmp_path):
    for index, road_type in enumerate(["Ramp", "Roundabout"]):
        data_dir = made_up.write_tables(
            tmp_path, accidents=[made_up.make_accident(1, road_type=road_type)]
        )
        write_feed_file(
            tmp_path,
            f"delivery-{index}",
            [made_up.make_report(index, 0, made_up.make_accident(2, road_type=None))],
        )
        imputed_df = preparation.stream_impute_reports(
            spark, data_dir, f"{tmp_path}/output"
        )
    assert [row.road_type for row in imputed_df.collect()] == ["Ramp", "Ramp"]


def test_uses_rocksdb_state_store_and_restores_session_conf(spark, blank, tmp_path):
    monitors.stream_missing_monitor(spark, blank, str(tmp_path))
    assert list(tmp_path.glob("progress/state/**/*.changelog"))
    assert not set(sinks.STATE_SETTINGS) & set(spark.conf.getAll)


def test_backlog_is_processed_in_multiple_micro_batches(spark, awkward, tmp_path):
    stream_df = feed.read_feed(
        spark, f"{awkward}/accident_feed.parquet", max_batch_bytes=1
    ).select("report_id")
    output_df = sinks.append_rows(
        feed.deduplicate_stream(stream_df, ["report_id"]), str(tmp_path)
    )
    assert_matches_sql(
        output_df, awkward, "select distinct report_id from accident_feed"
    )
    assert (tmp_path / "progress" / "commits" / "1").exists()
