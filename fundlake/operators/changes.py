"""Change detection between table versions and snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.joins import lookup_join
from fundlake.runtime import materialize


def build_change_feed(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return rows whose key exists in only one version, with ``change_type`` set to 'insert' or 'delete'.

    Intended for content-derived keys, where an update appears as a delete and an insert. Columns missing from a
    version are null in its rows.
    """
    inserts = new.join(old.select(key), key, "left_anti").withColumn(
        "change_type", F.lit("insert")
    )
    deletes = old.join(new.select(key), key, "left_anti").withColumn(
        "change_type", F.lit("delete")
    )
    return inserts.unionByName(deletes, allowMissingColumns=True)


def build_snapshot_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Materialize the distinct dates in ``date_col``, with the previous date as ``_prev`` and the next as ``_next``."""
    sorted_dates = df.agg(F.sort_array(F.collect_set(date_col)).alias("days"))
    neighbours_expr = f"(d, i) -> named_struct('{date_col}', d, '_prev', get(days, i - 1), '_next', get(days, i + 1))"
    return materialize(
        sorted_dates.selectExpr(f"inline(transform(days, {neighbours_expr}))")
    )


def pair_consecutive_snapshots(
    df: DataFrame, keys: Sequence[str], date_col: str, calendar: DataFrame | None = None
) -> DataFrame:
    """Pair each key's row with its row in the previous snapshot, for a table with one row per key and date.

    Each distinct date in ``df`` is a snapshot. The result contains the keys, ``date_col``, ``prev_<date_col>``, and
    the remaining columns in ``before`` and ``after`` structs, one of which is null if the key was absent. The first
    snapshot produces no rows. Each window partition holds one key's dates, so its size is bounded by the calendar.

    If ``df`` is a subset of a table, pass the full table's ``build_snapshot_calendar`` result as ``calendar``.
    """
    value_cols = [name for name in df.columns if name not in (*keys, date_col)]
    calendar = build_snapshot_calendar(df, date_col) if calendar is None else calendar

    key_window = Window.partitionBy(*keys).orderBy(date_col)
    rows = df.select(*keys, date_col, F.struct(*value_cols).alias("_now")).withColumns(
        {
            "_earlier": F.lag("_now").over(key_window),
            "_earlier_day": F.lag(date_col).over(key_window),
            "_later_day": F.lead(date_col).over(key_window),
        }
    )
    with_calendar = lookup_join(rows, calendar, [date_col]).withColumns(
        {
            "_before": F.when(
                F.col("_earlier_day") == F.col("_prev"), F.col("_earlier")
            ),
            "_stays": F.col("_later_day").eqNullSafe(F.col("_next")),
        }
    )
    current_pair = F.expr(
        f"named_struct('{date_col}', {date_col}, 'prev_{date_col}', _prev, 'before', _before, 'after', _now)"
    )
    delete_pair = F.expr(
        f"named_struct('{date_col}', _next, 'prev_{date_col}', {date_col}, 'before', _now, 'after', NULL)"
    )
    pairs = F.when(F.col("_stays"), F.array(current_pair)).otherwise(
        F.array(current_pair, delete_pair)
    )
    return with_calendar.select(*keys, F.inline(pairs)).where(
        F.col(f"prev_{date_col}").isNotNull()
    )
