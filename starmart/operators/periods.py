"""Operators on time periods.

Except in ``build_scd2_versions``, time is measured in discrete steps (dates, or month or year numbers)
and periods are inclusive at both ends. Rows are first aggregated to one per key and step, so a key's
window size is bounded by the number of time steps rather than by its row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, as_column
from starmart.functions.text import comparison_key_for
from starmart.operators.joins import lookup
from starmart.operators.ordering import (
    assign_range_blocks,
    with_lead,
    with_lag,
    with_running_totals,
)
from starmart.scratch import checkpoint


def assign_islands(
    periods: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return one row per key and start, with its latest end and its island number in ``spell_number``.

    An island, as in the gaps-and-islands pattern, is a run of overlapping or adjacent periods.
    """
    key_window = Window.partitionBy(*keys).orderBy(start)
    max_prior_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_island_start = F.coalesce(F.col(start) > max_prior_end + 1, F.lit(True))
    return (
        periods.groupBy(*keys, start)
        .agg(F.max(end).alias(end))
        .withColumn("spell_number", is_island_start.cast("int"))
        .withColumn("spell_number", F.sum("spell_number").over(key_window).cast("int"))
    )


def merge_periods(
    periods: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent periods into disjoint periods."""
    islands = assign_islands(
        periods.filter(F.col(start) <= F.col(end)), keys, start, end
    )
    return islands.groupBy(*keys, "spell_number").agg(
        F.min(start).alias(start), F.max(end).alias(end)
    )


def accumulate_deltas(
    deltas: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    end: ColumnOrName,
) -> DataFrame:
    """Convert deltas to running totals, with one row per key and time step from its first delta through ``end``.

    A period of any length contributes only two deltas, far fewer rows than one per time step.
    Each measure also gets a ``<measure>_change`` column with its net change since the previous step.
    """
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    running_totals = (
        deltas.groupBy(*keys, time_col)
        .agg(*[F.sum(name).alias(f"{name}_change") for name in measures])
        .withColumn("_through", as_column(end))
        .filter(F.col(time_col) <= F.col("_through"))
        .withColumns(
            {name: F.sum(f"{name}_change").over(key_window) for name in measures}
        )
        .withColumn(
            "_through", F.coalesce(F.lead(time_col).over(key_window) - 1, "_through")
        )
    )
    forward_filled = running_totals.select(
        "*", F.posexplode(F.sequence(time_col, "_through")).alias("_offset", "_step")
    )
    change_exprs = [
        f"if(_offset = 0, {name}_change, 0) AS {name}_change" for name in measures
    ]
    return forward_filled.selectExpr(
        *keys, f"_step AS {time_col}", *measures, *change_exprs
    )


def as_of_join(
    df: DataFrame, states: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Join each row to its key's latest state at or before ``time_col``, added as the struct ``output_col``.

    ``states`` has one row per key and time step. Both inputs are sorted into one timeline per key, so
    ``df`` should be pre-aggregated per time step rather than hold individual events.
    """
    attributes = [column for column in states.columns if column not in (key, time_col)]
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        states.select(
            key,
            time_col,
            F.struct(*attributes).alias(output_col),
            F.lit(False).alias("_is_row"),
        ),
        allowMissingColumns=True,
    )
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(time_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            output_col, F.last(output_col, ignorenulls=True).over(as_of_window)
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def find_overlapping_pairs(
    periods: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return each key's pairs of distinct, overlapping date periods as structs ``first`` and ``second``.

    ``first`` sorts lower by start, end and then the other columns. Two periods overlap when the
    second starts inside the first, so each period is joined only to the start dates it covers. The
    cost grows with the number of overlaps rather than quadratically with a key's periods. Start
    dates are looked up in one array per key and year, which has at most 366 elements.
    """
    period = F.struct(
        start, end, *[name for name in periods.columns if name not in (key, start, end)]
    )
    starts_by_year = periods.groupBy(key, F.year(start).alias("_year")).agg(
        F.collect_set(start).alias("_starts")
    )
    periods_by_year = periods.withColumn(
        "_year", F.explode(F.sequence(F.year(start), F.year(end)))
    )
    covered_start = F.explode(
        F.filter("_starts", lambda day: day.between(F.col(start), F.col(end)))
    )
    first_periods = lookup(periods_by_year, starts_by_year, [key, "_year"]).select(
        key, period.alias("first"), covered_start.alias("_start")
    )
    second_periods = periods.select(
        key, period.alias("second"), F.col(start).alias("_start")
    )
    return (
        first_periods.join(second_periods, [key, "_start"])
        .filter("first < second")
        .drop("_start")
    )


def build_scd2_versions(
    states: DataFrame,
    key: str,
    time_col: str,
    attributes: Sequence[str],
    states_per_task: int = 100_000,
) -> DataFrame:
    """Build SCD Type 2 versions from one row per key and time, keeping the rows where ``attributes`` changed.

    Adds ``version``, ``valid_from`` and ``valid_to``, which is null for the current version. The number
    of timestamps per key is unbounded, so if any key has more than ``states_per_task``, histories are
    range-partitioned into blocks instead of using one window partition per key.
    """
    states = states.select(key, time_col, *attributes)
    tracked_values = F.struct(
        [comparison_key_for(states, name).alias(name) for name in attributes]
    )
    is_change = ~tracked_values.eqNullSafe(F.col("_before"))
    if states.groupBy(key).count().filter(F.col("count") > states_per_task).isEmpty():
        key_window = Window.partitionBy(key).orderBy(time_col)
        changes = states.withColumn(
            "_before", F.lag(tracked_values).over(key_window)
        ).filter(is_change)
        versions = changes.withColumns(
            {
                "version": F.row_number().over(key_window),
                "valid_to": F.lead(time_col).over(key_window),
            }
        )
    else:
        changes = with_lag(
            assign_range_blocks(states, [key, time_col]),
            "_before",
            tracked_values,
            [key],
            time_col,
        ).filter(is_change)
        numbered = with_running_totals(
            checkpoint(changes.drop("_before")),
            [key],
            [time_col],
            {"version": F.lit(1)},
        )
        versions = with_lead(
            checkpoint(numbered), "valid_to", F.col(time_col), [key], time_col
        )
    return versions.select(
        key,
        F.col("version").cast("int"),
        *attributes,
        F.col(time_col).alias("valid_from"),
        "valid_to",
    )
