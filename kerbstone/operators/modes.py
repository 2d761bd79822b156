"""Imputation of missing values using the mode of each group.

Fitting and imputation are separate, so modes learned from one table can be saved, inspected and applied
to another table or to a stream.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    when,
)

from kerbstone.functions.numbers import sum_if
from kerbstone.operators.execution import Measured, checkpoint_with_stats
from kerbstone.operators.lookups import Lookup, split_lookups_by_name
from kerbstone.operators.missing import placeholder_to_null
from kerbstone.operators.reshape import map_positions_to_names


@dataclass(frozen=True)
class ModeRule:
    """A rule that imputes null or ``placeholder`` values in string column ``target`` with its mode per ``by`` group.

    Rules apply in order. If an earlier rule imputes the ``by`` column, grouping uses the imputed values;
    otherwise it uses the raw values, including placeholders.
    """

    target: str
    by: str
    placeholder: str | None = None

    @property
    def group(self) -> Column:
        return col(self.by).cast("string")

    @property
    def known(self) -> Column:
        return placeholder_to_null(self.target, self.placeholder)


@dataclass(frozen=True)
class GroupModes:
    """Fitted imputation rules. ``table`` holds each group's ``mode_value`` and supporting counts, and can be saved."""

    table: DataFrame
    lookups: dict[ModeRule, Lookup]

    @classmethod
    def from_table(cls, table: Measured, rules: Sequence[ModeRule]) -> "GroupModes":
        lookups_by_target = split_lookups_by_name(
            table, [rule.target for rule in rules]
        )
        return cls(
            table.frame, {rule: lookups_by_target[rule.target] for rule in rules}
        )

    def then(self, other: "GroupModes") -> "GroupModes":
        return GroupModes(
            self.table.unionByName(other.table), {**self.lookups, **other.lookups}
        )

    def fill(self, df: DataFrame, count_col: str | None = None) -> DataFrame:
        """Apply the rules in order. A missing value becomes null if its group is null, unseen or has no mode.

        If ``count_col`` is set, add a column of that name with the number of values imputed in each row.
        """
        df = df.withColumn(count_col, lit(0)) if count_col else df
        count_update = (
            {count_col: col(count_col) + isnotnull("_mode").cast("int")}
            if count_col
            else {}
        )
        for rule, mode_lookup in self.lookups.items():
            observed_value = rule.known
            with_mode_df = mode_lookup.add(
                df, "_mode", when(observed_value.isNull(), rule.group)
            )
            df = with_mode_df.withColumns(
                {rule.target: coalesce(observed_value, "_mode"), **count_update}
            )
        return df.drop("_mode")


def fit_modes(
    df: DataFrame, rules: Sequence[ModeRule], weight_col: str | None = None
) -> GroupModes:
    """Compute the mode per ``target_column`` and non-null ``group_value``. Ties go to the smallest value.

    Rules share a scan unless one depends on another's imputed values. Rows are weighted by ``weight_col``, if set.
    """
    fitted_modes = None
    for batch in _independent_batches(rules):
        input_df = fitted_modes.fill(df) if fitted_modes else df
        modes_df = _compute_modes(
            input_df, batch, col(weight_col) if weight_col else lit(1)
        )
        batch_modes = GroupModes.from_table(checkpoint_with_stats(modes_df), batch)
        fitted_modes = fitted_modes.then(batch_modes) if fitted_modes else batch_modes
    return fitted_modes


def _independent_batches(rules: Sequence[ModeRule]) -> list[list[ModeRule]]:
    batches: list[list[ModeRule]] = [[]]
    for rule in rules:
        if any(rule.by == earlier_rule.target for earlier_rule in batches[-1]):
            batches.append([])
        batches[-1].append(rule)
    return batches


def _compute_modes(
    df: DataFrame, rules: Sequence[ModeRule], weight: Column
) -> DataFrame:
    stack_exprs = [
        expr
        for position, rule in enumerate(rules)
        for expr in (lit(position), rule.group, rule.known)
    ]
    keys = "position", "group_value", "value"
    unpivoted_df = df.select(
        stack(lit(len(rules)), *stack_exprs).alias(*keys), weight.alias("rows")
    )
    counts_df = (
        unpivoted_df.dropna(subset=["group_value"])
        .groupBy(*keys)
        .agg(F.sum("rows").alias("rows"))
    )

    is_not_null = isnotnull("value")
    row_count = col("rows")
    smallest_mode = min_by("value", when(is_not_null, struct(-row_count, "value")))
    largest_mode = max_by("value", when(is_not_null, struct(row_count, "value")))
    modes_df = counts_df.groupBy("position", "group_value").agg(
        smallest_mode.alias("mode_value"),
        F.max(when(is_not_null, row_count).otherwise(0)).alias("mode_rows"),
        sum_if(is_not_null, row_count).alias("known_rows"),
        sum_if(~is_not_null, row_count).alias("missing_rows"),
        (~smallest_mode.eqNullSafe(largest_mode)).alias("is_tie"),
    )
    return map_positions_to_names(
        modes_df, [rule.target for rule in rules], "target_column"
    )
