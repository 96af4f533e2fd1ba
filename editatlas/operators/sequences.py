"""Skew-resistant lag and lead operations that avoid processing a whole page in one task.

A window partitioned by page grows with the page's history, so histories are split into bounded
segments instead. Interior rows get their neighbours within the segment. Only each segment's
boundary rows are then resolved in a shared window partition, identified by a null ``_lane``.

Nearly all pages fit in their first segment. Those rows go directly to the shared partition, so
they are shuffled only once, as with a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from editatlas.functions.revisions import epoch_hour
from editatlas.operators import PAGE_KEYS
from editatlas.operators.joins import can_broadcast
from editatlas.runtime import materialize_with_metrics

SEGMENT_SETTING = "spark.editatlas.segmentRows"
DEFAULT_SEGMENT_ROWS = 65536

# Rows sampled per segment to choose boundaries. The choice of boundaries does not affect results.
_SAMPLES_PER_SEGMENT = 256
_BOUNDARY_ROW_BYTES = 128

# Maps keys to a subset of a table containing all of their rows, e.g. through partition pruning.
Narrowing = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Ordering:
    """Partition keys, sort order and optional segment expression for row sequences.

    Rows with the same ``segment`` value must be consecutive in ``order``. If ``segment`` is not
    set, sequences are split by row count.
    """

    keys: Sequence[str]
    order: Sequence[str]
    segment: Column | None = None

    def window(self, *extra_keys: str | Column) -> WindowSpec:
        """Return an ordered window partitioned by ``keys`` and ``extra_keys``."""
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


def document_order(keys: Sequence[str] = PAGE_KEYS) -> Ordering:
    """Order each page's revisions by ``pos``, then ``revision``."""
    return Ordering(keys, ("pos", "revision"))


def time_order(keys: Sequence[str] = PAGE_KEYS) -> Ordering:
    """Order revisions by ``ts``, with hourly segments."""
    return Ordering(keys, ("ts", "page", "revision"), epoch_hour())


def split_by_length(
    df: DataFrame,
    keys: Sequence[str],
    lengths: DataFrame | None = None,
    prune: Narrowing | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into sequences that fit in one segment and longer ones (``None`` if absent).

    Short sequences need only one shuffle on ``keys`` for all steps. Counting reads only the key
    columns and is skipped if ``lengths`` provides each sequence's ``num_revisions``. If ``prune``
    is given, only the subset of ``df`` that it returns is scanned for long sequences.
    """
    spark = df.sparkSession
    if lengths is None:
        lengths = df.groupBy(*keys).agg(F.expr("count(*) AS num_revisions"))
    long_keys = lengths.filter(
        F.col("num_revisions") > _get_segment_size(spark)
    ).select(*keys)
    long_keys, metrics = materialize_with_metrics(long_keys, sequences="count(*)")
    if not metrics["sequences"]:
        return df, None
    candidates = prune(long_keys) if prune else df
    use_broadcast = can_broadcast(spark, metrics["sequences"] * _BOUNDARY_ROW_BYTES)
    long_keys = long_keys.hint("broadcast" if use_broadcast else "merge")
    return df.join(long_keys, list(keys), "anti"), candidates.join(
        long_keys, list(keys), "semi"
    )


def with_neighbours(
    df: DataFrame,
    ordering: Ordering,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
    numbered: bool = False,
    look_back: int = 1,
) -> DataFrame:
    """Add ``before`` and ``after`` structs with the given columns of the adjacent rows, or null.

    A ``look_back`` above 1 adds ``before_2`` and so on. If ``numbered`` is set, ``ordinal`` is the
    1-based row number within each sequence. Sort keys must be unique within a sequence. The columns
    ``_lane``, ``_is_cut`` and ``_is_joint`` are retained for ``find_previous_matches``.
    """
    keys = ordering.keys
    exprs = {}
    if before:
        exprs["before"] = F.lag(F.struct(*before))
        exprs |= {
            f"before_{n}": F.lag(F.struct(*before), n) for n in range(2, look_back + 1)
        }
    if after:
        exprs["after"] = F.lead(F.struct(*after))

    segment_window = ordering.window("_segment")
    df = _with_segments(df, ordering)
    # Repartition explicitly, or Spark would reuse an existing partitioning on the keys alone.
    tail_df = df.filter("_segment IS NOT NULL").repartition(*keys, "_segment")
    segment_cols = {name: expr.over(segment_window) for name, expr in exprs.items()}
    if numbered:
        tail_df = tail_df.join(
            _compute_segment_offsets(df, ordering), [*keys, "_segment"]
        )
        exprs["ordinal"] = F.row_number()
        segment_cols["ordinal"] = F.row_number().over(segment_window) + F.col("_offset")
    exists = F.lit(True)
    is_interior = F.lag(exists, look_back).over(segment_window) & F.lead(
        exists, look_back
    ).over(segment_window)
    tail_df = tail_df.withColumns(
        segment_cols | {"_lane": F.when(is_interior, F.col("_segment"))}
    )

    merge_window = ordering.window("_lane")
    full_window = merge_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_cols = {
        name: F.coalesce(name, expr.over(merge_window)) for name, expr in exprs.items()
    }
    return (
        df.filter("_segment IS NULL")
        .unionByName(tail_df, allowMissingColumns=True)
        .withColumns(
            merged_cols | {"_is_cut": F.max("_segment").over(full_window).isNotNull()}
        )
        .withColumn("_is_joint", F.expr("_lane IS NULL AND _segment IS NOT NULL"))
        .drop("_segment", "_offset")
    )


def _get_segment_size(spark: SparkSession) -> int:
    return int(spark.conf.get(SEGMENT_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def _with_segments(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Add ``_segment``, which is null for a sequence's first segment when split by row count."""
    if ordering.segment is not None:
        return df.withColumn("_segment", ordering.segment)
    segment_size = _get_segment_size(df.sparkSession)
    stride = max(segment_size // _SAMPLES_PER_SEGMENT, 1)
    sort_key = F.struct(*ordering.order)
    boundaries, metrics = materialize_with_metrics(
        df.filter(F.pmod(F.xxhash64(*ordering.keys, *ordering.order), stride) == 0)
        .withColumn("_number", F.row_number().over(ordering.window()))
        .filter(F.col("_number") % (segment_size // stride) == 0)
        .groupBy(*ordering.keys)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts")),
        most="max(size(_cuts))",
        total="sum(size(_cuts))",
    )
    if not metrics["most"]:
        return df.withColumn("_segment", F.lit(None).cast("int"))
    use_broadcast = can_broadcast(
        df.sparkSession, metrics["total"] * _BOUNDARY_ROW_BYTES
    )
    joined = df.join(
        boundaries.hint("broadcast" if use_broadcast else "merge"),
        list(ordering.keys),
        "left",
    )
    # Binary search for the number of boundaries at or before the row.
    steps = F.lit([2**bit for bit in reversed(range(metrics["most"].bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get("_cuts", index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    joined = joined.withColumn("_passed", F.aggregate(steps, F.lit(0), advance))
    return joined.selectExpr(*df.columns, "if(_passed > 0, _passed, NULL) AS _segment")


def _compute_segment_offsets(df: DataFrame, ordering: Ordering) -> DataFrame:
    offset_window = Window.partitionBy(*ordering.keys).orderBy(
        F.asc_nulls_first("_segment")
    )
    return (
        df.groupBy(*ordering.keys, "_segment")
        .count()
        .withColumn("_offset", F.sum("count").over(offset_window) - F.col("count"))
        .drop("count")
    )


def find_previous_matches(
    df: DataFrame, ordering: Ordering, match_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return rows whose non-null ``match_col`` value occurs earlier in their sequence.

    The ``earlier`` struct holds ``columns`` from the latest previous match. ``df`` must come from
    ``with_neighbours``, and rows are first matched within their existing ``_lane`` partitions. For
    split sequences, each value's first and last row per partition are then matched across them.
    """
    values = F.struct(*columns)
    local_window = ordering.window("_lane", "_is_joint", match_col)
    merge_window = ordering.window(
        match_col, "_is_open", F.expr("if(_is_open, NULL, _lane)")
    )
    return (
        df.filter(f"{match_col} IS NOT NULL")
        .withColumns(
            {
                "earlier": F.when(
                    ~F.col("_is_joint"), F.lag(values).over(local_window)
                ),
                "_is_last": F.lead(F.lit(False), default=True).over(local_window),
            }
        )
        .selectExpr("*", "_is_cut AND (earlier IS NULL OR _is_last) AS _is_open")
        .filter("earlier IS NOT NULL OR _is_open")
        .withColumn("earlier", F.coalesce("earlier", F.lag(values).over(merge_window)))
        .filter("earlier IS NOT NULL")
        .drop("_lane", "_is_cut", "_is_joint", "_is_last", "_is_open")
    )
