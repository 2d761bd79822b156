"""Schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ACCIDENT_COLUMNS = {
    "accident_index": TEXT,
    "accident_year": INT,
    "accident_reference": TEXT,
    "location_easting_osgr": DOUBLE,
    "location_northing_osgr": DOUBLE,
    "longitude": DOUBLE,
    "latitude": DOUBLE,
    "police_force": TEXT,
    "accident_severity": TEXT,
    "number_of_vehicles": INT,
    "number_of_casualties": INT,
    "accident_date": TEXT,
    "day_of_week": TEXT,
    "accident_time": TEXT,
    "local_authority_district": TEXT,
    "local_authority_ons_district": TEXT,
    "local_authority_highway": TEXT,
    "first_road_class": TEXT,
    "first_road_number": TEXT,
    "road_type": TEXT,
    "speed_limit": INT,
    "junction_detail": TEXT,
    "junction_control": TEXT,
    "second_road_class": TEXT,
    "second_road_number": TEXT,
    "pedestrian_crossing_human_control": TEXT,
    "pedestrian_crossing_physical_facilities": TEXT,
    "light_conditions": TEXT,
    "weather_conditions": TEXT,
    "road_surface_conditions": TEXT,
    "special_conditions_at_site": TEXT,
    "carriageway_hazards": TEXT,
    "urban_or_rural_area": TEXT,
    "did_police_officer_attend_scene_of_accident": TEXT,
    "trunk_road_flag": TEXT,
    "lsoa_of_accident_location": TEXT,
}

ACCIDENTS = _schema(**_ACCIDENT_COLUMNS)
TYPED_ACCIDENTS = _schema(**{**_ACCIDENT_COLUMNS, "accident_date": DateType()})
ACCIDENT_FEED = _schema(
    report_id=LONG, reported_at=TimestampType(), **_ACCIDENT_COLUMNS
)
ACCIDENT_LINES = _schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
CODE_LOOKUP = _schema(column_name=TEXT, raw_value=TEXT, code=INT)
INDICATOR_LEVELS = _schema(
    indicator_name=TEXT, column_name=TEXT, raw_value=TEXT, is_baseline=INT
)
ENGLAND_DEPRIVATION = _schema(
    lsoacode=TEXT,
    area_name=TEXT,
    income_score=DOUBLE,
    employment_score=DOUBLE,
    edust_score=DOUBLE,
    edust_rank=INT,
)
WALES_DEPRIVATION = _schema(
    local_area=TEXT, area_name=TEXT, income=INT, health=INT, education=INT
)
AREA_MOOD = _schema(
    lower_super_output_area=TEXT, area_name=TEXT, residents=INT, mood_indicator=DOUBLE
)

_NON_INTEGER_FEATURES = {
    "accident_index": TEXT,
    "longitude": DOUBLE,
    "latitude": DOUBLE,
    "education_deprivation_score": DOUBLE,
    "mood_indicator": DOUBLE,
    "mood_category": TEXT,
}


def feature_schema(column_names: list[str]) -> StructType:
    """Build a schema for a feature file that has none. Names are passed in because indicator columns are data-dependent."""
    return StructType(
        [
            StructField(name, _NON_INTEGER_FEATURES.get(name, INT))
            for name in column_names
        ]
    )
