import inspect
from pathlib import Path

import pytest

from kerbstone.catalog import QUERIES
from kerbstone.cli import main
from kerbstone.schemas import ACCIDENTS
from kerbstone.sources.files import read_parquet
from kerbstone.sources.tables import read_features


def test_every_query_is_listed_and_documented(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    readme = (
        Path(__file__).parent.parent.joinpath("README.md").read_text(encoding="utf-8")
    )
    for name, query in QUERIES.items():
        assert inspect.getdoc(query).startswith(descriptions[name])
        assert f"`{name}`" in readme


def test_missing_input_exits_with_single_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="kerbstone: .*nothing.csv"):
        main(
            [
                "clean",
                f"{tmp_path}/nothing.csv",
                f"{tmp_path}/features",
                f"{tmp_path}/lookup",
            ]
        )


def test_downstream_stages_run_individually(spark, awkward, tmp_path, caplog):
    def get_paths(*table_names):
        return [f"{awkward}/{name}.parquet" for name in table_names]

    encoded = get_paths("encoded_accidents", "code_lookup")
    enriched = [f"{tmp_path}/enriched", f"{tmp_path}/lookup"]
    main(
        [
            "enrich",
            *get_paths("england_deprivation", "wales_deprivation"),
            *encoded,
            *enriched,
        ]
    )
    main(["load", *enriched, "--features-table", "accidents_2010"])
    assert "accidents_2010 created" in caplog.text
    main(["reports", *enriched, f"{tmp_path}/reports"])
    weekday_rows = read_parquet(spark, f"{tmp_path}/reports/weekday").collect()
    assert (
        sum(row.accidents for row in weekday_rows)
        == read_features(spark, enriched[0]).count()
        > 0
    )
    main(["enrich-mood", *get_paths("area_mood"), *encoded, f"{tmp_path}/mood"])
    assert read_parquet(spark, f"{tmp_path}/mood").columns[-2:] == [
        "mood_indicator",
        "mood_category",
    ]
