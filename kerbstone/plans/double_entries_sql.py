"""DuckDB reference queries for ``double_entries``."""

from kerbstone.plans.common_sql import comma_join
from kerbstone.schemas import ACCIDENTS
from kerbstone.vocabulary import ID_COLUMNS

CONTENT_COLUMNS = comma_join(name for name in ACCIDENTS.names if name not in ID_COLUMNS)

DUPLICATE_GROUPS = f"""
select accident_index, min(accident_index) over copies as first_index, count(*) over copies as set_size,
       row_number() over (copies order by accident_index) as copy_no, accident_index <> first_index as is_surplus
from accidents window copies as (partition by {CONTENT_COLUMNS}) qualify set_size > 1
"""

DEDUPLICATED_ACCIDENTS = f"""
select * from accidents qualify row_number() over (partition by {CONTENT_COLUMNS} order by accident_index) = 1
"""
