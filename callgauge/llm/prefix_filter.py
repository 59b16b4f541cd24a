"""Exact prefix filtering for set similarity joins across components (Xiao et al., 2008).

If two sets meet the similarity threshold, their rarest shared shingle must rank early in both. A
*prefix* is a row for a node and one such shingle. An *index prefix* ranks early enough for its node
to be the smaller set of the pair. Joining prefixes only to index prefixes loses no matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgauge.llm.frames import skew_safe_join
from callgauge.llm.shingles import JaccardSimilarityConfig


def find_cross_component_keys(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return the ``key`` values found in multiple components, with row counts in ``holders``."""
    is_cross_component = (F.min("component") != F.max("component")).alias("several")
    per_key = df.groupBy(key).agg(
        F.count("*").alias("holders"), is_cross_component, *aggregates
    )
    return per_key.filter("several").drop("several")


def compute_prefixes(
    shingle_sets: DataFrame, config: JaccardSimilarityConfig
) -> DataFrame:
    """Return the shingles that could be the rarest a node shares with a match in another component.

    With a node's shingles sorted by ascending frequency, ``rest`` counts the current and following
    ones, giving an upper bound on the overlap. Shingles found in only one component are excluded,
    since they cannot contribute to it.
    """
    with_size = shingle_sets.withColumn("size", F.size("shingles"))
    postings = with_size.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    return (
        skew_safe_join(
            postings, find_cross_component_keys(postings, "shingle"), "shingle"
        )
        .withColumn("rest", F.row_number().over(by_frequency_desc))
        .filter(config.reached(F.col("rest"), F.col("size"), F.col("rest")))
        .drop("holders")
    )


def _is_index_prefix(config: JaccardSimilarityConfig) -> Column:
    """Check that the overlap bound allows an equal-size match, as a pair's smaller set requires."""
    return config.reached(F.col("rest"), F.col("size"), F.col("size"))


def filter_active_prefixes(
    prefixes: DataFrame, config: JaccardSimilarityConfig
) -> DataFrame:
    """Keep cross-component prefixes that could match the smallest set indexed on their shingle."""
    min_index_size = F.min(F.when(_is_index_prefix(config), F.col("size"))).alias(
        "smallest"
    )
    return (
        skew_safe_join(
            prefixes,
            find_cross_component_keys(prefixes, "shingle", min_index_size),
            "shingle",
        )
        .filter(config.reached(F.col("rest"), F.col("size"), F.col("smallest")))
        .select(*prefixes.columns)
    )


def select_index_prefixes(
    prefixes: DataFrame, config: JaccardSimilarityConfig
) -> DataFrame:
    """Select the index prefixes, aliased as the ``other`` (smaller) side of the join."""
    return prefixes.filter(_is_index_prefix(config)).selectExpr(
        "node AS other",
        "rest AS other_rest",
        "size AS other_size",
        "(shingle, component) AS party",
    )


def mean_candidates_per_prefix(
    prefixes: DataFrame, config: JaccardSimilarityConfig
) -> float | None:
    """Compute the mean number of cross-component candidates per prefix without generating pairs."""
    num_rows = F.col("rows")
    num_indexed = F.col("partners")
    per_component = prefixes.groupBy("shingle", "component").agg(
        F.sum(F.lit(1.0)).alias("rows"),
        F.count_if(_is_index_prefix(config)).alias("partners"),
    )
    num_pairs = (
        F.sum(num_rows) * F.sum(num_indexed) - F.sum(num_rows * num_indexed)
    ).alias("pairs")
    per_shingle = per_component.groupBy("shingle").agg(
        num_pairs, F.sum(num_rows).alias("rows")
    )
    return per_shingle.agg(F.sum("pairs") / F.sum(num_rows)).first()[0]


def top_candidate_pairs(
    prefixes: DataFrame, config: JaccardSimilarityConfig
) -> DataFrame:
    """Pair each prefix with the index prefix that has the highest overlap bound relative to size.

    This favours sets with little unique content, such as the original of several near duplicates.
    """
    overlap_ratio = (F.col("other_rest") / F.col("other_size")).alias("slack")
    by_shingle = select_index_prefixes(prefixes, config).groupBy("party.shingle")
    best = by_shingle.agg(F.max(F.struct(overlap_ratio, "*")).alias("best")).select(
        "shingle", "best.*"
    )
    return _distinct_pairs(
        skew_safe_join(prefixes, best, "shingle").filter(_is_candidate_pair(config))
    )


def all_candidate_pairs(
    prefixes: DataFrame, index_prefixes: DataFrame, config: JaccardSimilarityConfig
) -> DataFrame:
    """Pair each prefix with all ``index_prefixes`` from other components that satisfy the bounds.

    Prefixes are first joined to one summary row per shingle and component. This avoids generating
    pairs within a large component, or with a component that cannot meet the threshold.
    """
    component_bounds = index_prefixes.groupBy("party", "party.shingle").agg(
        F.max("other_rest").alias("other_rest"), F.min("other_size").alias("other_size")
    )
    candidates = skew_safe_join(prefixes, component_bounds, "shingle").filter(
        _is_candidate_pair(config)
    )
    pairs = skew_safe_join(candidates, index_prefixes, "party").filter(
        "other_size <= size"
    )
    return _distinct_pairs(pairs.filter(_is_candidate_pair(config)))


def _is_candidate_pair(config: JaccardSimilarityConfig) -> Column:
    can_match = config.reached(
        F.least("rest", "other_rest"), F.col("size"), F.col("other_size")
    )
    return can_match & (F.col("component") != F.col("party.component"))


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    canonical_pair = [
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ]
    return pairs.select(*canonical_pair).distinct()
