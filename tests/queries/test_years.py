from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

from kerbstone.operators.execution import create_local_dataframe
from kerbstone.plans import years
from kerbstone.sources.files import csv_writer, read_parquet
from kerbstone.sources.tables import read_features
from kerbstone.vocabulary import BASELINES, CASUALTIES, CODED_COLUMNS, KEY, SEVERITY
from tests.support import made_up
from tests.support.brute_force import LIGHTING
from tests.support.codegen import JIT_METHOD_LIMIT_BYTES, max_method_code_size
from tests.support.compare import collect_rows, read_table_rows
from tests.support.scans import get_scan_row_counts, get_scanned_columns

DISTRICT = "local_authority_ons_district"


def test_reading_wide_encoded_year_stays_within_jit_method_limit(spark, tmp_path):
    levels = [
        {
            "indicator_name": f"{column}_{value}",
            "column_name": column,
            "raw_value": value,
            "is_baseline": 0,
        }
        for column in BASELINES
        for value in "abcde"
    ]
    accident = made_up.make_accident(
        1, **{**dict.fromkeys(BASELINES, "b"), "road_type": "z"}
    )
    data_dir = made_up.write_tables(
        tmp_path, accidents=[accident], indicator_levels=levels
    )
    encoded_df = years.encode_new_year(spark, data_dir)
    (row,) = encoded_df.collect()
    assert row.indicators == "|".join(
        sorted(f"{name}_b" for name in BASELINES if name not in (LIGHTING, "road_type"))
    )
    assert (
        row.light_indicator == f"{LIGHTING}_b"
        and "road_type" in row.unseen_columns.split("|")
    )
    assert max_method_code_size(encoded_df) <= JIT_METHOD_LIMIT_BYTES


def make_data_dir_with_default_mappings(folder, accidents):
    """Create a data directory whose code lookup and indicator levels cover only the default test accident's values."""
    default_accident = made_up.make_accident(0)
    source_columns = {
        name: "urban_or_rural_area" if name == "is_urban" else name
        for name in CODED_COLUMNS
    }
    codes = [
        {
            "column_name": name,
            "raw_value": str(default_accident[source_columns[name]]),
            "code": 1,
        }
        for name in source_columns
    ]
    levels = [
        {
            "indicator_name": f"{name}_plain",
            "column_name": name,
            "raw_value": default_accident[name],
            "is_baseline": 0,
        }
        for name in BASELINES
    ]
    return made_up.write_tables(
        folder, accidents=accidents, code_lookup=codes, indicator_levels=levels
    )


def test_encoding_large_year_scans_encoded_rows_and_csv_once(
    spark, tmp_path, nothing_is_small
):
    # Synthetic data: unseen values with a unique, a duplicate and a null key, plus a null that doesn't count as unseen.
    rows = [
        made_up.make_accident(number, location_easting_osgr=float(number))
        for number in range(20)
    ]
    rows[1] |= {"road_type": "Towpath"}
    rows[2] |= {"road_type": "Towpath", KEY: rows[3][KEY]}
    rows[4] |= {"road_type": "", KEY: None}
    rows[5] |= {"junction_detail": None}
    data_dir = make_data_dir_with_default_mappings(tmp_path, rows)
    output_dir = f"{tmp_path}/output"
    encoded_rows, csv_scans = [], []

    def encode():
        encoded_rows.extend(
            years.encode_new_year(spark, data_dir, output_dir).collect()
        )

    scan_row_counts = get_scan_row_counts(
        spark,
        "/scratch-",
        lambda: csv_scans.extend(get_scanned_columns(spark, "output/features", encode)),
    )
    unseen_by_key = {rows[1][KEY]: "road_type", rows[3][KEY]: "road_type"}
    assert Counter((row[KEY], row.unseen_columns) for row in encoded_rows) == Counter(
        (row[KEY], unseen_by_key.get(row[KEY], "")) for row in rows
    )
    unseen_counts = spark.read.parquet(f"{output_dir}/unseen_values").collect()
    assert sorted(unseen_counts) == [("road_type", "", 1), ("road_type", "Towpath", 2)]
    assert (scan_row_counts, len(csv_scans)) == ([3, 3, 20], 1)


def test_districts_are_compared_year_on_year(run, data_dir):
    labels = {
        (row["column_name"], row["code"]): row["raw_value"]
        for row in read_table_rows(data_dir, "code_lookup")
    }
    combined_rows = read_table_rows(data_dir, "encoded_accidents") + collect_rows(
        run(years.encode_new_year).frame
    )
    accident_counts = Counter()
    fatal_counts = Counter()
    casualty_counts = Counter()
    for row in {row[KEY]: row for row in combined_rows}.values():
        code = row[DISTRICT]
        group_key = row[KEY][:4], (
            None if code is None else labels.get((DISTRICT, code), str(code))
        )
        accident_counts[group_key] += 1
        fatal_counts[group_key] += labels.get((SEVERITY, row[SEVERITY])) == "Fatal"
        casualty_counts[group_key] += row[CASUALTIES] or 0

    report_df = run(years.append_feature_year).frame
    sorted_years = sorted({year for year, _ in accident_counts})
    expected = [
        (
            year,
            district,
            count,
            fatal_counts[year, district],
            casualty_counts[year, district],
            None if prev_year is None else count - prev_count,
        )
        for prev_year, year in zip([None, *sorted_years], sorted_years)
        for district in {district for _, district in accident_counts}
        for count, prev_count in [
            (accident_counts[year, district], accident_counts[prev_year, district])
        ]
    ]
    assert Counter(report_df.collect()) == Counter(expected)


def test_append_year_rewrites_only_affected_partitions_and_is_safe_to_retry(
    spark, tmp_path
):
    existing_df = create_local_dataframe(
        spark, [("2009a", 1), ("2010a", 2), ("2010b", 3)], f"{KEY} string, x int"
    )
    new_df = create_local_dataframe(
        spark, [(7, 4, "2010b"), (8, 5, "2011a")], f"y int, x int, {KEY} string"
    )
    failing_df = new_df.repartition(2).withColumn(
        "y", raise_error("stopped").cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        years.append_year(existing_df, failing_df, str(tmp_path))
    assert sorted(read_parquet(spark, str(tmp_path)).collect()) == existing_df.collect()

    for _ in range(2):
        rows = years.append_year(existing_df, new_df, str(tmp_path)).read().collect()
        assert sorted(rows) == [
            ("2009a", 1, None),
            ("2010a", 2, None),
            ("2010b", 4, 7),
            ("2011a", 5, 8),
        ]
    assert len(list(tmp_path.glob("*/part=2009"))) == 1


def test_append_year_scans_csv_once(spark, tmp_path):
    existing_df = create_local_dataframe(
        spark, [("2010a", 1), ("2010b", 2)], f"{KEY} string, x int"
    )
    csv_writer(
        create_local_dataframe(spark, [("2010b", 3), ("2011a", 4)], existing_df.schema)
    )(csv_path := f"{tmp_path}/new")
    new_df = read_features(spark, csv_path)
    output_path = f"{tmp_path}/all_years"
    assert (
        len(
            get_scanned_columns(
                spark,
                csv_path,
                lambda: years.append_year(existing_df, new_df, output_path),
            )
        )
        == 1
    )
    assert sorted(read_parquet(spark, output_path).collect()) == [
        ("2010a", 1),
        ("2010b", 3),
        ("2011a", 4),
    ]
