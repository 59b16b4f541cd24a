"""Aggregate call scores, complaints and accounts over every combination of the given dimensions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgauge.functions.columns import explode_rows, alias_columns
from callgauge.functions.numbers import finite_or_null
from callgauge.operators.lookup import join_one_to_one
from callgauge.operators.percentiles import QUARTILES, exact_percentiles
from callgauge.sources.scratch import checkpoint


def build_scorecard(calls: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build a cube of call metrics over ``dimensions``, with each row's grouping set in ``level``.

    Scores and accounts are pre-aggregated at the finest grain. Only those counts are replicated per
    grouping set, and the exact quartiles never sort a large group, so the grand total does not
    cause task skew.
    """
    group_cols = ["level", *dimensions]
    score_counts = checkpoint(
        calls.groupBy(*dimensions, finite_or_null(F.col("score")).alias("score")).agg(
            F.count("*").alias("rows"),
            F.count_if("complaint").alias("complaints"),
            F.count("complaint").alias("answers"),
        )
    )
    score_counts = _expand_grouping_sets(score_counts, dimensions)
    scored_count = F.sum(F.when(F.col("score").isNotNull(), F.col("rows")).otherwise(0))
    totals = score_counts.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        scored_count.alias("scored"),
        F.try_divide(F.sum(F.col("score") * F.col("rows")), scored_count).alias(
            "mean_score"
        ),
        F.try_divide(F.sum("complaints"), F.sum("answers")).alias("complaint_share"),
        F.count("score").alias("size"),
    )
    totals = checkpoint(totals)
    account_counts = _count_distinct_accounts(calls, dimensions)
    quartiles = exact_percentiles(
        score_counts,
        "score",
        QUARTILES,
        group_cols,
        frequency="rows",
        group_sizes=totals,
    )
    level_names = F.lit(
        [",".join(subset) or "all" for subset in _grouping_sets(dimensions)]
    )
    return join_one_to_one(
        join_one_to_one(totals, account_counts, group_cols), quartiles, group_cols
    ).select(
        level_names[F.col("level")].alias("level"),
        *(*dimensions, "row_count", "accounts", "scored", "mean_score"),
        *("p25", "p50", "p75", "complaint_share"),
    )


def _count_distinct_accounts(calls: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count the distinct ``accounts`` in each group of each grouping set.

    Sort each account's distinct rows with the grouping set's dimensions first, and count the rows
    where any of those dimensions changes: the account's first occurrence in each group. Unlike
    distinct counts, these counts are additive, so accounts need not be replicated per grouping set.
    """
    sort_orders = {
        subset: _sort_order_with_prefix(subset, dimensions)
        for subset in _grouping_sets(dimensions)
    }
    change_cols = {
        order: f"change_{n}"
        for n, order in enumerate(dict.fromkeys(sort_orders.values()))
    }
    account_groups = calls.select(*dimensions, "account_id").distinct()
    for order, name in change_cols.items():
        account_groups = account_groups.withColumn(name, _first_changed_position(order))
    partial_counts = {
        f"credit_{level}": F.count_if(F.col(change_cols[order]) <= len(subset))
        for level, (subset, order) in enumerate(sort_orders.items())
    }
    return (
        _expand_grouping_sets(
            account_groups.groupBy(*dimensions).agg(*alias_columns(partial_counts)),
            dimensions,
        )
        .groupBy("level", *dimensions)
        .agg(F.sum(F.array(*partial_counts)[F.col("level")]).alias("accounts"))
    )


def _sort_order_with_prefix(
    subset: tuple[str, ...], dimensions: Sequence[str]
) -> tuple[str, ...]:
    """Return a sort order whose leading columns are those of ``subset``.

    Prefer a rotation of ``dimensions``, so that several grouping sets share one sort.
    """
    rotations = (
        (*dimensions[start:], *dimensions[:start]) for start in range(len(dimensions))
    )
    return next(
        (order for order in rotations if set(order[: len(subset)]) == set(subset)),
        subset,
    )


def _first_changed_position(order: Sequence[str]) -> Column:
    """Return the 1-based position of the first ``order`` column that differs from the previous row.

    Rows are compared within an account. The result is 0 for an account's first row, and null if
    ``account_id`` is null.
    """
    sort_cols = ["account_id", *order]
    account_window = Window.partitionBy("account_id").orderBy(*sort_cols)
    first_change = F.when(F.col("account_id").isNull(), None)
    for position, name in enumerate(sort_cols):
        first_change = first_change.when(
            ~F.col(name).eqNullSafe(F.lag(name).over(account_window)), position
        )
    return first_change


def _grouping_sets(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    sizes = range(len(dimensions) + 1)
    return [subset for size in sizes for subset in combinations(dimensions, size)]


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each row per grouping set, setting the dimensions outside that set to null.

    ``level`` is the grouping set's index, which is smaller to shuffle and sort than its name.
    """
    expanded = explode_rows(
        {
            "level": F.lit(level),
            **{name: F.when(F.lit(name in subset), F.col(name)) for name in dimensions},
        }
        for level, subset in enumerate(_grouping_sets(dimensions))
    )
    return df.select(expanded, *df.drop(*dimensions).columns)
