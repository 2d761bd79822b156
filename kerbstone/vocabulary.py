"""Column names, labels and conventions used to clean and encode police accident reports."""

KEY = "accident_index"
AREA = "lsoa_of_accident_location"
SEVERITY = "accident_severity"
ATTENDED = "did_police_officer_attend_scene_of_accident"
CASUALTIES = "number_of_casualties"
VEHICLES = "number_of_vehicles"

# Count columns, in the order in which their outliers are removed.
COUNT_COLUMNS = (CASUALTIES, VEHICLES)
# Identifier columns; duplicate entries differ only in these.
ID_COLUMNS = (KEY, "accident_reference")
# Columns that the key and the coordinates make redundant.
REDUNDANT_COLUMNS = (
    "accident_year",
    "accident_reference",
    "location_easting_osgr",
    "location_northing_osgr",
)
# Sort key for reports on the same accident; the report that sorts last supersedes the others.
REPORT_ORDER = ("reported_at", "report_id")

# Default seed for all random operations.
SEED = 2011

SPEED_LIMITS = (20, 30, 40, 50, 60, 70)
TRUNK = "Trunk (Roads managed by Highways England)"
NON_TRUNK = "Non-trunk"
NO_SECOND_ROAD = "-1"
# Placeholder road number for unnumbered roads. The trailing space is part of the source value.
UNNUMBERED_ROAD = "first_road_class is C or Unclassified. These roads do not have official numbers so recorded as zero "

# Labels used to compute the two derived flags. Darkness with the lights lit does not count as dark.
WEEKEND_DAYS = ("Saturday", "Sunday")
RAINING = ("Raining no high winds", "Raining + high winds")
UNLIT_DARKNESS = ("Darkness - lights unlit", "Darkness - no lighting")

# Missing-value placeholders by column. In any other column the same strings are valid categories.
PLACEHOLDERS = {
    "light_conditions": "Darkness - lighting unknown",
    "road_surface_conditions": "Data missing or out of range",
    "trunk_road_flag": "Data missing or out of range",
    "local_authority_highway": "-1",
    AREA: "-1",
}

# Codes for the ordinal and binary columns, keyed by encoded column name.
FIXED_CODES = {
    SEVERITY: {"Slight": 1, "Serious": 2, "Fatal": 3},
    "trunk_road_flag": {NON_TRUNK: 0, TRUNK: 1},
    ATTENDED: {"No": 0, "Yes": 1},
    "is_urban": {"Rural": 0, "Urban": 1},
}
# Raw columns that are renamed during encoding.
ENCODED_COLUMN_RENAMES = {"urban_or_rural_area": "is_urban"}
# Columns that are label-encoded from the distinct values in the data.
LABEL_ENCODED_COLUMNS = (
    "police_force",
    "local_authority_district",
    "local_authority_ons_district",
    "local_authority_highway",
    AREA,
    "speed_limit",
)
CODED_COLUMNS = (*FIXED_CODES, *LABEL_ENCODED_COLUMNS)

# One-hot encoded columns and the baseline level dropped from each. None means the smallest level.
BASELINES = {
    "first_road_class": "Unclassified",
    "second_road_class": "-1",
    "day_of_week": None,
    "road_surface_conditions": None,
    "road_type": None,
    "light_conditions": "Daylight",
    "weather_conditions": "Other",
    "junction_detail": "Other junction",
    "junction_control": "Data missing or out of range",
    "pedestrian_crossing_human_control": "None within 50 metres ",
    "pedestrian_crossing_physical_facilities": "No physical crossing facilities within 50 metres",
    "special_conditions_at_site": "None",
    "carriageway_hazards": "None",
}

# Feature files supplied without a levels table use lowercase level names, these baselines,
# and shortened indicator prefixes for two columns.
ARCHIVE_BASELINES = {
    "first_road_class": "unclassified",
    "second_road_class": "-1",
    "day_of_week": "friday",
    "road_surface_conditions": "dry",
    "road_type": "dual_carriageway",
    "light_conditions": "daylight",
    "weather_conditions": "other",
    "junction_detail": "other_junction",
    "junction_control": "data_missing_or_out_of_range",
    "pedestrian_crossing_human_control": "none",
    "pedestrian_crossing_physical_facilities": "none",
    "special_conditions_at_site": "none",
    "carriageway_hazards": "none",
}
ARCHIVE_PREFIXES = {
    "pedestrian_crossing_human_control": "crossing_control",
    "pedestrian_crossing_physical_facilities": "crossing_facility",
}

# Labels for the four bins of each area measure, in ascending order of value.
EDUCATION_LEVELS = ("Highly Deprived", "Deprived", "Educated", "Highly Educated")
MOOD_BANDS = ("Very Content", "Content", "Deprived", "Very Deprived")
