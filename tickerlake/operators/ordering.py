"""Row numbers over a sort order without putting a whole group in one task.

``row_number()`` over a window sends every row of a window partition to one
task, and a window without a partition key sends the whole input there. A
thread holding a third of all listed comment ids, or a global ranking, would
then run on a single core. ``sequence_number`` instead:

1. sorts globally by (groups, order); range partitioning splits a hot group
   over many tasks;
2. tags each row with its task (partition) and its place within the task,
   and writes that to the shared folder, so a retried task sees the very
   same layout;
3. counts each (task, group) piece, a table with at most one row per group
   plus one per task, and sums the counts of the earlier pieces of the group;
4. joins the offsets back on (task, group), which spreads a hot group over
   as many tasks as it was split into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import cut_lineage

_PART, _LOCAL, _FIRST, _BEFORE = "_seq_part", "_seq_local", "_seq_first", "_seq_before"

# monotonically_increasing_id() puts the task's partition index above bit 33
# and the row's place within the task below it.
_PARTITION_SHIFT = 33


def sequence_number(df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = (), name: str = "seq") -> DataFrame:
    """``df`` with ``name`` = 1-based ``row_number()`` over (PARTITION BY groups ORDER BY order).

    ``order`` must make rows of a group distinct for the numbering to be
    repeatable. Group values may be NULL (NULL is one group).
    """
    columns = df.columns
    ordered = df.orderBy(*[F.col(g).asc_nulls_first() for g in groups], *order)
    part = F.spark_partition_id()
    tagged = cut_lineage(
        ordered.select(
            "*",
            part.alias(_PART),
            (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _PARTITION_SHIFT)).alias(_LOCAL),
        ),
        "sequence",
    )
    pieces = tagged.groupBy(_PART, *groups).agg(F.count("*").alias("_n"), F.min(_LOCAL).alias(_FIRST))
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(_PART, *groups, _FIRST, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(_BEFORE))
    if not groups:
        # One row per task: a size bounded by the partition count.
        offsets = F.broadcast(offsets)
    t, o = tagged.alias("t"), offsets.alias("o")
    cond = [F.col(f"t.{_PART}") == F.col(f"o.{_PART}")] + [F.col(f"t.{g}").eqNullSafe(F.col(f"o.{g}")) for g in groups]
    number = F.col(f"t.{_LOCAL}") - F.col(f"o.{_FIRST}") + F.col(f"o.{_BEFORE}") + F.lit(1)
    return t.join(o, cond).select(*[F.col(f"t.{c}") for c in columns], number.alias(name))
