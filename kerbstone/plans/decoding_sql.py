"""DuckDB reference queries for ``decoding``."""

from kerbstone.plans.common_sql import decode_label, comma_join
from kerbstone.vocabulary import ARCHIVE_BASELINES, ARCHIVE_PREFIXES, CODED_COLUMNS


def decode_one_hot(feature: str) -> str:
    """Return SQL that decodes a one-hot feature from its first active indicator in ``ones``, defaulting to the baseline."""
    prefix = ARCHIVE_PREFIXES.get(feature, feature) + "_"
    levels = (
        f"[name[{len(prefix) + 1}:] for name in ones if starts_with(name, '{prefix}')]"
    )
    return f"coalesce({levels}[1], '{ARCHIVE_BASELINES[feature]}')"


FEATURES_WITH_ACTIVE_INDICATORS = """(
    select *, list_value(unpack(if(columns(*)::varchar = '1', alias(columns(*)), null))) as ones
    from encoded_accidents)"""

DECODED_LABELS = f"""
select accident_index, {comma_join(f"{decode_label(name, 'features')} as {name}" for name in (*CODED_COLUMNS, "week_number"))}
from encoded_accidents as features
"""

DECODED_CATEGORIES = f"""
select accident_index, {comma_join(f"{decode_one_hot(feature)} as {feature}" for feature in ARCHIVE_BASELINES)}
from {FEATURES_WITH_ACTIVE_INDICATORS}
"""

YEARS_AND_REFERENCES = """
select accident_index, substring(accident_index, 1, 4) as accident_year,
       substring(accident_index, 5) as accident_reference
from encoded_accidents
"""
