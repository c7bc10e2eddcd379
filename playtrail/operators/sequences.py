"""Ordered per-key processing that stays parallel under key skew.

A window or ``collect_list`` over a key sends all of its rows to one task, and salting would destroy
their order. Long sequences are therefore range-partitioned into *segments* of about
``spark.playtrail.segmentRows`` consecutive rows. Segments are processed in parallel, and only their
one-row summaries are combined. Split points are sampled from the rows, so they can also split a
burst within one millisecond. The choice of split points affects query cost, never the result.

Long sequences are materialized once in the shared directory, and all summaries are computed from
that copy. Short sequences need one scan and one shuffle, however many operations are chained.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtrail.functions.arrays import projection_barrier
from playtrail.operators.joins import join_lookup
from playtrail.workspace import checkpoint, materialize_as_parquet

SEGMENT = "segment"
SEGMENT_ROWS_SETTING = "spark.playtrail.segmentRows"
DEFAULT_SEGMENT_ROWS = 16_384

# Approximate fan-out of a sequence's split-point tree. The tree keeps arrays of split points and
# of segment summaries bounded as the data grows.
CUTS_PER_NODE = 1024

# A short sequence, or a row with few duplicates, is very unlikely to be sampled this many times.
_MIN_SAMPLE_COUNT = 3


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated over a segmented sequence.

    ``over`` is applied twice: to the rows within a segment, and to the per-segment aggregates that
    ``summarise`` produces for a sequence. ``combine`` merges the two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column) -> WindowMeasure:
    """Build a measure for ``value`` in the previous row; null for the first row."""
    return _offset_measure(value, F.lag, F.max_by)


def lead_value(value: Column) -> WindowMeasure:
    """Build a measure for ``value`` in the next row; null for the last row."""
    return _offset_measure(value, F.lead, F.min_by)


def last_non_null(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null ``value`` in preceding rows; null if there is none."""
    preceding_frame = (Window.unboundedPreceding, -1)
    return WindowMeasure(
        value,
        over=lambda v, window: F.last(v, ignorenulls=True).over(
            window.rowsBetween(*preceding_frame)
        ),
        summarise=lambda v, position: F.max_by(v, F.when(v.isNotNull(), position)),
        combine=F.coalesce,
    )


def total_before(value: Column) -> WindowMeasure:
    """Build a measure for the running sum of ``value`` over preceding rows; 0 for the first row."""
    return WindowMeasure(
        value,
        over=lambda v, window: F.sum(v).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summarise=lambda v, _: F.sum(v),
        combine=lambda local, cross_segment: F.coalesce(local, F.lit(0))
        + F.coalesce(cross_segment, F.lit(0)),
    )


def total(value: Column) -> WindowMeasure:
    """Build a measure for the sum of ``value`` over the whole sequence."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        over=lambda v, window: F.sum(v).over(window.rowsBetween(*full_frame)),
        summarise=lambda v, _: F.sum(v),
        combine=lambda local, cross_segment: F.coalesce(cross_segment, local),
    )


def _offset_measure(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    def over(column: Column, window: WindowSpec) -> Column:
        # The struct distinguishes an adjacent row with a null value from a missing adjacent row.
        row_exists = offset_fn(F.lit(True)).over(window)
        return F.when(
            row_exists, F.struct(offset_fn(column).over(window).alias("value"))
        )

    return WindowMeasure(
        value,
        over,
        boundary_agg,
        combine=lambda local, cross_segment: F.coalesce(local, cross_segment)["value"],
    )


@dataclass(frozen=True)
class Sequences:
    """Rows grouped into sequences by ``keys``, ordered by ``order`` ascending with nulls first.

    ``short`` holds the unsplit sequences. ``long`` holds the split ones, if any, with a ``segment``
    number that increases along each sequence. Dividing that number by each of the ``radixes`` in
    turn gives the segment's ancestors in the split-point tree, ending at the root, 0.

    Duplicate rows cannot be split across segments. If a row is heavily duplicated, ``is_collapsed``
    is set and identical rows are merged. The ``copies`` column always holds the number of input
    rows that a row represents.
    """

    short: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    long: DataFrame | None = None
    radixes: tuple[int, ...] = ()
    is_collapsed: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        payload: Sequence[str] = (),
    ) -> Sequences:
        """Build sequences from ``df``, using one sampling pass to split the long ones.

        Only the named columns are kept. Long sequences, if any, take one more pass to materialize.
        """
        df = df.select(*keys, *order, *payload)
        keys = tuple(keys)
        order = tuple(order)
        keyed = df.withColumns(
            {"owner": F.xxhash64(*keys), "position": F.struct(*order)}
        )
        default_copies = F.lit(1).cast("long").alias("copies")
        split_points = _sample_split_points(keyed.select("owner", "position"))
        if split_points is None:
            return cls(df.select("*", default_copies), keys, order)

        short, long, radixes = _assign_segments(keyed, split_points)
        long = long.select(*df.columns, SEGMENT)
        if split_points.saw_many_copies:
            long = long.groupBy(*long.columns).agg(F.count("*").alias("copies"))
        else:
            long = long.select("*", default_copies)
        short = short.select(*df.columns, default_copies)
        return cls(
            short,
            keys,
            order,
            materialize_as_parquet(long),
            radixes,
            split_points.saw_many_copies,
        )

    @property
    def is_split(self) -> bool:
        """Whether any sequence was split into segments."""
        return self.long is not None

    @property
    def group(self) -> tuple[str, ...]:
        """The columns of :attr:`rows` that identify a segment."""
        return (*self.keys, SEGMENT) if self.is_split else self.keys

    @property
    def rows(self) -> DataFrame:
        """The rows of all sequences. The segment is null for unsplit sequences."""
        if not self.is_split:
            return self.short
        return self.short.unionByName(self.long, allowMissingColumns=True)

    def transform(
        self, func: Callable[[DataFrame, tuple[str, ...]], DataFrame]
    ) -> Sequences:
        """Apply ``func`` to ``short`` and ``long``, passing each its grouping columns."""
        long = func(self.long, self.group) if self.is_split else None
        return replace(self, short=func(self.short, self.keys), long=long)

    def where(self, condition: Column) -> Sequences:
        """Filter the rows of every sequence by ``condition``."""
        return self.transform(lambda df, _: df.where(condition))

    def divided_by(self, name: str, value: Column) -> Sequences:
        """Subdivide each sequence by adding the low-cardinality ``value`` as key column ``name``."""
        with_key = self.transform(lambda df, _: df.withColumn(name, value))
        return replace(with_key, keys=(*self.keys, name))

    def gather(
        self, payload: Sequence[str] = (), where: Column | None = None
    ) -> Sequences:
        """Collect each segment into one row with a sorted ``events`` array.

        Rows that fail ``where`` are dropped before the shuffle, but their segment still appears.
        """
        event = F.struct(*self.order, *payload)
        events = F.sort_array(
            F.collect_list(event if where is None else F.when(where, event))
        )
        return self.transform(
            lambda df, group_cols: df.groupBy(*group_cols).agg(events.alias("events"))
        )

    def distinct(self) -> Sequences:
        """Deduplicate rows by position. A subsequent :meth:`annotate` reuses the shuffle and sort."""

        def deduplicate(df: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
            window = Window.partitionBy(*group_cols).orderBy(*self.order)
            is_duplicate = F.lag(F.lit(True), default=False).over(window)
            for name in self.order:
                is_duplicate &= F.lag(name).over(window).eqNullSafe(F.col(name))
            flagged = df.withColumn("is_repeat", is_duplicate)
            return flagged.where(~F.col("is_repeat")).drop("is_repeat", "copies")

        return self.transform(deduplicate)

    def annotate(self, **measures: WindowMeasure) -> Sequences:
        """Add one column per measure."""

        def add_measures(df: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
            window = Window.partitionBy(*group_cols).orderBy(*self.order)
            df = df.withColumns(
                {n: m.over(m.value, window) for n, m in measures.items()}
            )
            cross_segment = dict.fromkeys(measures, F.lit(None))
            if SEGMENT in group_cols:
                df = self.attach(df, self._from_other_segments(measures))
                cross_segment = {
                    name: F.col("other_segments")[name] for name in measures
                }
            df = df.withColumns(
                {n: m.combine(F.col(n), cross_segment[n]) for n, m in measures.items()}
            )
            return df.drop("other_segments")

        return self.transform(add_measures)

    def annotate_within_segments(
        self, then_by: Sequence[Column], **measures: WindowMeasure
    ) -> Sequences:
        """Like :meth:`annotate`, but evaluated within each segment, which saves a pass and a join.

        This is enough to compare rows at the same position, since they always share a segment.
        ``then_by`` breaks ties between those rows.
        """

        def add_measures(df: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
            window = Window.partitionBy(*group_cols).orderBy(*self.order, *then_by)
            return df.withColumns(
                {
                    n: m.combine(m.over(m.value, window), F.lit(None))
                    for n, m in measures.items()
                }
            )

        return self.transform(add_measures)

    def attach(self, df: DataFrame, segment_lookup: DataFrame) -> DataFrame:
        """Join a table with one row per segment, broadcasting it only if its measured size is small."""
        return join_lookup(
            df, materialize_as_parquet(segment_lookup), self.group, even_keys=True
        )

    def _from_other_segments(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        position = F.struct(*self.order)
        summaries = self.long.groupBy(*self.group).agg(
            *[m.summarise(m.value, position).alias(n) for n, m in measures.items()]
        )
        window = Window.partitionBy(*self.keys).orderBy(SEGMENT)
        cross_segment = F.struct(
            *[m.over(F.col(n), window).alias(n) for n, m in measures.items()]
        )
        return summaries.select(
            *self.keys, SEGMENT, cross_segment.alias("other_segments")
        )


@dataclass(frozen=True)
class _SplitPoints:
    """Sampled split points of the long sequences.

    ``table`` has one row per ``owner`` (key hash) and ``position``. ``most`` is an upper bound on
    the number of split points in any one sequence.
    """

    table: DataFrame
    most: int
    saw_many_copies: bool


def _sample_split_points(positions: DataFrame) -> _SplitPoints | None:
    segment_rows = positions.sparkSession.conf.get(
        SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)
    )
    # Checkpoint the sample so that every plan branch and every retry uses the same split points.
    sample = checkpoint(positions.sample(fraction=1 / int(segment_rows), seed=0))
    hot_keys = (
        sample.groupBy("owner").count().where(F.col("count") >= _MIN_SAMPLE_COUNT)
    )
    hottest_key = hot_keys.orderBy(F.desc("count")).first()
    if hottest_key is None:
        return None
    points_df = (
        sample.groupBy("owner", "position").count().join(hot_keys, "owner", "left_semi")
    )
    points_df = checkpoint(points_df)
    has_many_duplicates = not points_df.where(
        F.col("count") >= _MIN_SAMPLE_COUNT
    ).isEmpty()
    return _SplitPoints(
        points_df.drop("count"), hottest_key["count"], has_many_duplicates
    )


def _assign_segments(
    df: DataFrame, split_points: _SplitPoints
) -> tuple[DataFrame, DataFrame, tuple[int, ...]]:
    """Return the unsplit rows, the split rows with segment numbers, and those numbers' radixes.

    Rows traverse the split-point tree from the root. Each level holds about one in
    ``CUTS_PER_NODE`` of the next level's split points.
    """
    strides = [1]
    while strides[0] * CUTS_PER_NODE < split_points.most:
        strides.insert(0, strides[0] * CUTS_PER_NODE)
    long, points_df = (
        side.withColumn(SEGMENT, F.lit(0).cast("long"))
        for side in (df, split_points.table)
    )
    radixes: tuple[int, ...] = ()
    for stride in strides:
        level_point = F.when(F.xxhash64("position") % stride == 0, F.col("position"))
        sorted_points = F.sort_array(F.collect_list(level_point)).alias("cuts")
        nodes = checkpoint(points_df.groupBy("owner", SEGMENT).agg(sorted_points))
        radix = nodes.agg(F.max(F.size("cuts"))).first()[0] + 1
        long = join_lookup(long, nodes, ["owner", SEGMENT])
        if not radixes:
            short = long.where(F.isnull("cuts"))
            long = long.where(F.isnotnull("cuts"))
        long = _append_segment_digit(long, radix)
        radixes = (radix, *radixes)
        if stride > 1:
            points_df = checkpoint(
                _append_segment_digit(
                    join_lookup(points_df, nodes, ["owner", SEGMENT]), radix
                )
            )
    return short, long, radixes


def _append_segment_digit(df: DataFrame, radix: int) -> DataFrame:
    """Append a base-``radix`` digit to each row's segment number.

    The digit is the number of ``cuts`` at or before the row's position, found by binary search.
    """
    search_df = df.withColumn("cuts_passed", F.lit(0))
    for power in reversed(range((radix - 1).bit_length())):
        candidate_count = F.col("cuts_passed") + 2**power
        accepted_count = F.when(
            F.get("cuts", candidate_count - 1) <= F.col("position"), candidate_count
        )
        search_df = search_df.withColumn(
            "cuts_passed", accepted_count.otherwise(F.col("cuts_passed"))
        )
    segment = F.col(SEGMENT) * radix + F.col("cuts_passed")
    return search_df.select(
        *df.drop("cuts", SEGMENT).columns, projection_barrier(segment.alias(SEGMENT))
    )
