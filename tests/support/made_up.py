"""Builders for small test input tables. All locations, labels and corrupt values are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbstone import schemas
from kerbstone.sources.tables import DECLARED_SCHEMAS
from kerbstone.vocabulary import (
    ARCHIVE_BASELINES,
    ARCHIVE_PREFIXES,
    AREA,
    ATTENDED,
    CODED_COLUMNS,
    COUNT_COLUMNS,
    FIXED_CODES,
    NON_TRUNK,
    LABEL_ENCODED_COLUMNS,
    TRUNK,
    UNNUMBERED_ROAD,
)

MISSING_DATA_LABEL = "Data missing or out of range"
AREA_CODES = [f"E{number:02d}" for number in range(12)] + ["W01", "W02", "W03"]
YEAR_START = datetime(2011, 1, 1, tzinfo=timezone.utc)

# Typical values per column. The first value of each is the default; together they form a valid accident.
TYPICAL_VALUES = {
    "location_easting_osgr": [400_000.0, 410_000.0, 523_456.0],
    "location_northing_osgr": [200_000.0, 310_000.0],
    "longitude": [-1.5, *[step / 8 - 3 for step in range(30)]],
    "latitude": [52.5, *[50 + step / 10 for step in range(60)]],
    "police_force": ["Northmoor", "Southmoor", "Eastfen"],
    "accident_severity": ["Slight", "Slight", "Serious", "Fatal"],
    "number_of_vehicles": [2, 1, 2, 3],
    "number_of_casualties": [1, 1, 1, 2],
    "accident_date": [
        "03/01/2011",
        "01/01/2011",
        "02/01/2011",
        "31/12/2011",
        "15/06/2011",
        "29/02/2012",
    ],
    "day_of_week": ["Monday", "Friday", "Saturday", "Sunday"],
    "accident_time": ["08:30", "8:5", "23:59", "00:00"],
    "local_authority_district": ["Ashby", "Brook, Upper", "Île Verte"],
    "local_authority_ons_district": [f"District {letter}" for letter in "ABCDEFGHIJKL"],
    "local_authority_highway": ["Ashby Roads", "Brook Roads", "-1"],
    "first_road_class": ["A", "A(M)", "Unclassified"],
    "first_road_number": ["4.0", "4", "4.7", UNNUMBERED_ROAD],
    "road_type": ["Single carriageway", "Dual carriageway", "Roundabout", None],
    "speed_limit": [30, 20, 40, 50, 60, 70],
    "junction_detail": ["Crossroads", "Other junction"],
    "junction_control": ["Give way", MISSING_DATA_LABEL],
    "second_road_class": ["B", "-1"],
    "second_road_number": ["12.0", UNNUMBERED_ROAD, "-1", None],
    "pedestrian_crossing_human_control": [
        "None within 50 metres ",
        "None within 50 metres",
        "School patrol",
    ],
    "pedestrian_crossing_physical_facilities": [
        "No physical crossing facilities within 50 metres",
        "Zebra",
    ],
    "light_conditions": [
        "Daylight",
        "Darkness - lights lit",
        "Darkness - no lighting",
        "Darkness - lighting unknown",
    ],
    "weather_conditions": ["Fine no high winds", "Raining + high winds", "Other", None],
    "road_surface_conditions": ["Dry", "Wet or damp", MISSING_DATA_LABEL],
    "special_conditions_at_site": ["None", "Mud"],
    "carriageway_hazards": ["None", "Shed load"],
    "urban_or_rural_area": ["Urban", "Rural"],
    ATTENDED: ["Yes", "No"],
    "trunk_road_flag": [NON_TRUNK, TRUNK, MISSING_DATA_LABEL],
    AREA: [*AREA_CODES, "-1", "-1", "-1"],
}

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "None",
    "null",
    "dry",
    "Dry ",
    "a.b`c",
    "it's \\",
    'say "hi", then',
    "two\nlines",
    "～",
    "🚗",
]
EDGE_CASES_BY_TYPE = {
    "string": [None, None, None, *EDGE_CASE_STRINGS],
    "int": [None, 0, -3, 5, 9, 15, 100],
    "double": [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1e-7],
}
EDGE_CASES_BY_COLUMN = {
    "accident_date": [
        "29/02/2011",
        "2011-03-04",
        "1/2/2011",
        "00/00/0000",
        "03/01/2011\n",
        " 3/01/2011",
        "٠٣/01/2011",
    ],
    "accident_time": ["24:00", "7:60", "123:4", "7:5:1", " 7:05", "7:05\n", "-1:05"],
    "first_road_number": [
        "A41",
        "-4.7",
        "-0.5",
        "4.",
        ".5",
        "+4",
        " 4",
        "1e3",
        "2147483648",
        "2147483647.9",
    ],
}

INDICATOR_COLUMNS = [
    f"{ARCHIVE_PREFIXES.get(column, column)}_{level}"
    for column in ARCHIVE_BASELINES
    for level in ("b", "a")
]
CODED_FEATURE_COLUMNS = (*CODED_COLUMNS, "week_number")
FEATURE_SCHEMA = schemas.feature_schema(
    [
        "accident_index",
        "longitude",
        "latitude",
        *COUNT_COLUMNS,
        *CODED_FEATURE_COLUMNS,
        "month_of_year",
        "day_of_month",
        *INDICATOR_COLUMNS,
    ]
)
SCHEMAS = {**DECLARED_SCHEMAS, "encoded_accidents": FEATURE_SCHEMA}


def ids(accident_id: int) -> dict:
    return {
        "accident_index": f"2011{accident_id:05d}",
        "accident_year": 2011,
        "accident_reference": f"{accident_id:05d}",
    }


def make_accident(accident_id: int, **overrides) -> dict:
    """Build an accident record from valid default values, with ``overrides`` applied."""
    return {
        **ids(accident_id),
        **{name: values[0] for name, values in TYPICAL_VALUES.items()},
        **overrides,
    }


def make_report(report_id: int, hours_into_year: float, payload: dict) -> dict:
    return {
        "report_id": report_id,
        "reported_at": YEAR_START + timedelta(hours=hours_into_year),
        **payload,
    }


def to_csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\n", " ")


def make_file_lines(
    file_name: str, lines: list[str], first_line_no: int = 1
) -> list[dict]:
    numbered_lines = enumerate(lines, first_line_no)
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table to ``folder`` as two Parquet files and return the folder path. Omitted tables are empty."""
    for name in SCHEMAS:
        for part in (0, 1):
            write_table(
                folder / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                tables.get(name, [])[part::2],
            )
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with edge-case values, many ties, and one duplicate group holding a third of the accidents."""
    rng = random.Random(seed)
    accidents = _generate_accidents(rng)
    return {
        "accidents": accidents,
        "accident_feed": _generate_report_feed(rng),
        "accident_lines": _generate_file_lines(rng),
        "encoded_accidents": _generate_features(rng),
        "code_lookup": _generate_code_lookup(rng),
        "indicator_levels": _levels(),
        **_generate_area_tables(rng),
    }


def make_null_tables() -> dict[str, list[dict]]:
    """Build tables in which all nullable columns are null, except for a few constant columns."""
    constant_values = {
        "number_of_vehicles": 2,
        "longitude": 0.1,
        "speed_limit": 30,
        "trunk_road_flag": TRUNK,
    }
    accidents = [
        {**ids(number), **constant_values, "accident_time": str(number)}
        for number in range(4)
    ] + [ids(4)]
    return {
        "accidents": accidents,
        "accident_feed": [make_report(number, 0, ids(number)) for number in (3, 9)],
        "accident_lines": make_file_lines("blank.csv", ["", "", "x"]),
        "encoded_accidents": [
            {"accident_index": ""},
            *[{"accident_index": key, AREA: 0} for key in "abc"],
        ],
        "code_lookup": [{"column_name": AREA, "raw_value": "E01", "code": 0}],
        "england_deprivation": [{"lsoacode": "E01", "edust_rank": 7}],
        "wales_deprivation": [{}, {}],
        "area_mood": [{}, {"lower_super_output_area": "E01", "mood_indicator": 0.3}],
    }


def _make_edge_case_accident(rng: random.Random, accident_id: int) -> dict:
    row = ids(accident_id)
    edge_case_rate = rng.choice([0, 0, 0.25])
    for name, typical_values in TYPICAL_VALUES.items():
        edge_cases = EDGE_CASES_BY_TYPE[
            schemas.ACCIDENTS[name].dataType.simpleString()
        ] + 3 * EDGE_CASES_BY_COLUMN.get(name, [])
        row[name] = rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )
    return row


def _generate_accidents(rng: random.Random) -> list[dict]:
    accident_ids = iter(rng.sample(range(1000), 1000))
    rows = [_make_edge_case_accident(rng, next(accident_ids)) for _ in range(330)]
    missing_value_overrides = [
        {},
        {},
        {"road_type": None},
        {"trunk_road_flag": MISSING_DATA_LABEL},
        {AREA: "-1"},
        {"light_conditions": None},
    ]
    rows += [
        {
            **rng.choice(rows),
            **ids(next(accident_ids)),
            **rng.choice(missing_value_overrides),
        }
        for _ in range(60)
    ]
    rows += [
        make_accident(next(accident_ids), longitude=value)
        for value in (0.0, -0.0, math.nan, math.nan, None)
    ]
    rows += [
        make_accident(next(accident_ids), accident_index=key, speed_limit=70)
        for key in ("", "2011～", "2011🚗")
    ]
    rows += [
        make_accident(
            next(accident_ids), light_conditions="Darkness - lighting unknown"
        )
        for _ in range(200)
    ]
    rng.shuffle(rows)
    return rows


def _generate_report_feed(rng: random.Random) -> list[dict]:
    payloads = [
        _make_edge_case_accident(rng, rng.choice([7, *range(960, 1040)]))
        for _ in range(150)
    ]
    payloads += [
        {**rng.choice(payloads), **ids(rng.randrange(1030, 1060))} for _ in range(30)
    ]
    payloads += rng.sample(payloads, 20)
    report_ids = rng.sample(range(-50, 5000), len(payloads))
    hour_offsets = [-0.001, 0, 23.999, 24, 500, 500, 9000]
    reports = [
        make_report(report_id, rng.choice(hour_offsets), payload)
        for report_id, payload in zip(report_ids, payloads)
    ]
    reports += rng.choices(reports, k=30) + reports[:1] * 100
    rng.shuffle(reports)
    return reports


def _generate_file_lines(rng: random.Random) -> list[dict]:
    columns = schemas.ACCIDENTS.names
    numeric_edge_cases = [
        "+7",
        "007",
        " 7",
        "7.0",
        "seven",
        "2147483648",
        "-2147483648",
        "1e3",
        ".5",
        "5.",
        "1e999",
        "1d",
        "0x10",
    ]
    headers_by_file = {
        "plain.csv": columns,
        "shuffled.csv": [
            *rng.sample(columns[:-2], len(columns) - 2),
            "officer_note",
            "speed_limit",
        ],
        "keyless.csv": columns[1:4],
    }
    line_records = []
    for file_name, header in headers_by_file.items():
        rows = [_make_edge_case_accident(rng, accident_id) for accident_id in range(40)]
        rows += [
            make_accident(99, **{name: text})
            for name in ("speed_limit", "latitude")
            for text in numeric_edge_cases
        ]
        rows += [
            make_accident(99, accident_index=""),
            make_accident(99, officer_note='a "long", long note ' * 2000),
        ]
        lines = [to_csv_line(row.get(name) for name in header) for row in rows]
        valid_line = lines[-1]
        lines += [
            "",
            to_csv_line(header),
            valid_line,
            valid_line[:20],
            valid_line + ",",
            valid_line + '"',
            '"' + valid_line,
            'x"y' + valid_line,
        ]
        lines += [
            ",".join(['""'] * len(header)),
            ",".join(['"1"'] * len(header)),
            '"a"b' + valid_line[valid_line.index(",") :],
        ]
        line_records += make_file_lines(
            file_name, [to_csv_line(header), *lines], first_line_no=rng.choice([1, 5])
        )
    line_records += make_file_lines(
        "broken header.csv", ['accident_index,"speed', "1,2"]
    )
    line_records += make_file_lines("empty header.csv", ["", "1", "1,2"])
    line_records += make_file_lines("only header.csv", ['accident_index,,"a,b"'])
    rng.shuffle(line_records)
    return line_records


def _generate_features(rng: random.Random) -> list[dict]:
    keys = ["", "201", "20🚗0x", *[f"2010{number:04d}" for number in range(400)]]
    values_by_column = {
        **dict.fromkeys(
            ["longitude", "latitude"],
            TYPICAL_VALUES["longitude"] + EDGE_CASES_BY_TYPE["double"],
        ),
        **dict.fromkeys(
            [*COUNT_COLUMNS, *CODED_FEATURE_COLUMNS, "month_of_year", "day_of_month"],
            [None, 0, 1, 1, 2, 3, 3, 30, 99],
        ),
        **dict.fromkeys(INDICATOR_COLUMNS, [0, 0, 0, 1, 1, 2, None]),
        "local_authority_ons_district": [None, *range(14)],
        AREA: [None, *range(18), *[3] * 9],
    }
    return [
        {
            "accident_index": key,
            **{name: rng.choice(values) for name, values in values_by_column.items()},
        }
        for key in keys
    ]


def _generate_code_lookup(rng: random.Random) -> list[dict]:
    entries = [
        (column, label, code)
        for column, codes in FIXED_CODES.items()
        for label, code in codes.items()
    ]
    for column in LABEL_ENCODED_COLUMNS:
        # Omit the first label from the lookup and map the second to two codes.
        labels = [
            str(label)
            for label in dict.fromkeys(TYPICAL_VALUES[column])
            if label != "-1"
        ]
        entries += [
            (column, label, code)
            for code, label in enumerate([*labels[1:], labels[1], "Dry ", ""])
        ]
    entries += [
        ("week_number", "2010-01-01 - 2010-01-02", 0),
        *rng.choices(entries, k=20),
    ]
    return [
        dict(zip(schemas.CODE_LOOKUP.names, entry))
        for entry in entries
        if entry[0] != "local_authority_highway"
    ]


def _levels() -> list[dict]:
    """Build each column's indicator levels: its first typical value (the baseline), its second, and one that never occurs."""
    return [
        dict(
            zip(
                schemas.INDICATOR_LEVELS.names,
                [f"{column}_{suffix}", column, value, int(suffix == "0")],
            )
        )
        for column in ARCHIVE_BASELINES
        for suffix, value in zip(
            ["0", "a", "never.set"], [*TYPICAL_VALUES[column][:2], "Unheard of"]
        )
    ]


def _generate_area_tables(rng: random.Random) -> dict[str, list[dict]]:
    def sample_area_name() -> str | None:
        return rng.choice(
            ["Île Verte 001A", "Dŵr, Isaf", *EDGE_CASES_BY_TYPE["string"]]
        )

    # Ranks 25, 50 and 75 and mood value 0.1 fall on band boundaries. The extreme values don't join to any accident.
    england_ranks = [500, 0, 25, 26, 50, 75, 76, 100, None, 60]
    wales_ranks = [
        ("W01", 3),
        ("W01", 3),
        ("W01", 90),
        ("w02", 5),
        ("W03 ", 900),
        ("E04", 10),
        (None, None),
        ("", 1),
    ]
    mood_values = [9.0, -0.2, 0.1, 0.4, 0.7, 1.0, math.nan, None, math.inf, 0.11]
    return {
        "england_deprivation": [
            {
                "lsoacode": code,
                "area_name": sample_area_name(),
                "edust_rank": rank,
                "edust_score": rng.choice(mood_values),
            }
            for code, rank in zip(AREA_CODES, england_ranks)
        ],
        "wales_deprivation": [
            {},
            *[
                {"local_area": code, "area_name": sample_area_name(), "education": rank}
                for code, rank in wales_ranks
            ],
        ],
        "area_mood": [
            {
                "lower_super_output_area": code,
                "area_name": sample_area_name(),
                "mood_indicator": mood,
            }
            for code, mood in [
                *zip(AREA_CODES, mood_values),
                ("E02", 0.1),
                ("E02", 0.9),
                (None, 0.5),
            ]
        ],
    }
