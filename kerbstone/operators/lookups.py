"""Key-value lookups for batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, map_from_arrays, try_element_at

from kerbstone.functions.columns import complex_literal
from kerbstone.operators.execution import Measured
from kerbstone.operators.joins import skew_aware_join

MAX_INLINE_ROWS = 128


@dataclass(frozen=True)
class Lookup:
    """A two-column table mapping unique string or integer keys to values.

    Very small lookups inline their ``entries`` as a map literal instead of joining, which also lets
    Spark prune the lookup from scans that do not need it.
    """

    pairs: Measured
    entries: dict | None = None

    @classmethod
    def of(cls, pairs: Measured) -> "Lookup":
        return cls(
            pairs,
            (
                dict(pairs.frame.collect())
                if pairs.is_small and pairs.rows <= MAX_INLINE_ROWS
                else None
            ),
        )

    def add(self, df: DataFrame, output_col: str, key: Column) -> DataFrame:
        """Set ``output_col`` to the value for ``key``, or to null if there is no match."""
        if self.entries is not None:
            (_, key_type), (_, value_type) = self.pairs.frame.dtypes
            keys = complex_literal(list(self.entries), f"array<{key_type}>")
            values = complex_literal(
                list(self.entries.values()), f"array<{value_type}>"
            )
            return df.withColumn(
                output_col, try_element_at(map_from_arrays(keys, values), key)
            )
        table = Measured(
            self.pairs.frame.toDF("_key", "_value"), self.pairs.rows, self.pairs.size
        )
        joined_df = skew_aware_join(df.withColumn("_key", key), table, ["_key"])
        return joined_df.withColumn(output_col, col("_value")).drop("_key", "_value")


def split_lookups_by_name(table: Measured, names: Sequence[str]) -> dict[str, Lookup]:
    """Build one ``Lookup`` per name from a table whose first three columns are name, non-null key and value."""
    name_col, key_col, value_col = table.frame.columns[:3]
    inline_entries = {}
    if table.is_small:
        row_counts = (
            dict(table.frame.groupBy(name_col).count().collect())
            if table.rows > MAX_INLINE_ROWS
            else {}
        )
        inline_entries = {
            name: {} for name in names if row_counts.get(name, 0) <= MAX_INLINE_ROWS
        }
    if inline_entries:
        for row in (
            table.frame.where(col(name_col).isin(*inline_entries))
            .select(name_col, key_col, value_col)
            .collect()
        ):
            inline_entries[row[name_col]][row[key_col]] = row[value_col]
    return {
        name: Lookup(
            table.part(
                table.frame.where(col(name_col) == name).select(key_col, value_col)
            ),
            inline_entries.get(name),
        )
        for name in names
    }
