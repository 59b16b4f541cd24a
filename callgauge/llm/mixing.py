"""Mix the sources of a corpus to target weights, using weighted fair queueing.

Each source is a queue of its shuffled documents, repeated ``max_epochs`` times. A document's
virtual finish time is its source's cumulative word count divided by the source's weight. All queues
are range-sorted together by that time and truncated at the budget. Every prefix of that order has
the target proportions, and an exhausted source's share is redistributed to the others.

Only DataFrame functions are used, and neither a single source nor the list of sources has to fit
in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import column, sum_or_zero
from callgauge.llm.frames import (
    Materializer,
    skew_safe_join,
    replicate_rows,
    row_key,
    workspace,
)
from callgauge.llm.ordering import with_running_totals
from callgauge.llm.words import WORD_PATTERN
from callgauge.sources.scratch import checkpoint


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a mix.

    ``weight`` is an expression over ``source`` (the name), ``source_number`` (1-based, in code point
    order, nulls last) and ``source_size`` (the word count), such as ``F.pow("source_size", 0.7)``.
    Sources with a null or non-positive weight are excluded. The budget is ``budget_share`` of the
    total word count, and no document is sampled more than ``max_epochs`` times.
    """

    weight: Column
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget_share must not be negative, and max_epochs must be positive"
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many times the mix samples each row of ``docs``, without shuffling any text.

    Returns one row per input row: its ``key`` (see ``row_key``), ``source`` and ``size`` in words;
    its source's ``source_size``, ``weight`` and ``target``; and ``word_offsets``, the start offset
    of each of its draws in the mix. Documents are never split, so the mix ends with the last one
    that fits the budget, and each source meets its target to within about one document.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled.
    Every row counts as a document, including duplicates and rows with a null id. Ties in finish time
    are broken by source order. Results are deterministic regardless of input partitioning, other
    columns only affect the random order, and empty input produces empty output.
    """
    word_count = F.regexp_count(column(text_column), F.lit(WORD_PATTERN))
    doc_sizes = docs.select(
        row_key(docs, id_column).alias("key"),
        column(source_column).cast("string").alias("source"),
        F.coalesce(word_count, F.lit(0)).cast("bigint").alias("size"),
    )
    with workspace(docs.sparkSession, "mixing") as materialize:
        doc_sizes = materialize(
            doc_sizes.withColumn("entry", F.monotonically_increasing_id())
        )
        sources, budget = _compute_source_targets(doc_sizes, config, materialize)
        entries = skew_safe_join(doc_sizes, sources, "source")
        eligible = entries.filter("size > 0 AND weight > 0")
        draws = _schedule_draws(eligible, config, materialize).filter(
            F.col("mix_words") <= budget
        )
        offsets = draws.groupBy("entry").agg(
            F.sort_array(F.collect_list(F.col("mix_words") - F.col("size"))).alias(
                "word_offsets"
            )
        )
        empty_offsets = F.array().cast("array<bigint>")
        plan = entries.join(offsets, "entry", "left").select(
            *("key", "source", "size", "source_size", "weight", "target"),
            F.coalesce("word_offsets", empty_offsets).alias("word_offsets"),
        )
        return checkpoint(plan)


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` samples it."""
    plan = plan_mix(docs, config, id_column, text_column, source_column)
    draw_counts = plan.groupBy("key").agg(F.sum(F.size("word_offsets")).alias("times"))
    return replicate_rows(docs, id_column, draw_counts.filter("times > 0"))


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig, materialize: Materializer
) -> tuple[DataFrame, float]:
    """Return one row per source with its weight and target, along with the total word budget."""
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    by_name = [F.col("source").asc_nulls_last()]
    sources = with_running_totals(
        sources, by_name, {"source_number": F.lit(1)}, materialize
    )
    weight = F.greatest(F.nanvl(config.weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = materialize(sources.withColumn("weight", weight))
    budget = config.budget_share * sources.agg(sum_or_zero("source_size")).first()[0]

    # Targets are weights times a common scale. Redistributing the unused share of exhausted sources
    # raises the scale, which may exhaust more. This is Newton's method and converges in a few steps.
    capacity = F.col("source_size") * config.max_epochs
    scale = 0.0
    while True:
        is_exhausted = capacity <= F.col("weight") * scale
        remaining = budget - sum_or_zero(F.when(is_exhausted, capacity))
        scale_df = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_exhausted, F.col("weight"))))
        )
        if (next_scale := scale_df.first()[0] or 0.0) <= scale:
            return (
                sources.withColumn(
                    "target", F.least(F.col("weight") * scale, capacity)
                ),
                budget,
            )
        scale = next_scale


def _schedule_draws(
    entries: DataFrame, config: MixConfig, materialize: Materializer
) -> DataFrame:
    """Return every possible draw of each entry, with the running word total as ``mix_words``."""
    sort_hash = F.xxhash64("key", F.lit(config.seed)).alias("lot")
    hashed = entries.select(
        "entry", "source_number", "source_size", "weight", "size", sort_hash
    )
    # Use one global running total across all queues, so a large source can span many tasks.
    order = ["source_number", "lot", "entry"]
    cumulative = materialize(
        with_running_totals(hashed, order, {"line": F.col("size")}, materialize)
    )
    source_offsets = cumulative.groupBy("source_number").agg(
        F.min(F.expr("line - size")).alias("head")
    )

    finish_time = F.expr("(epoch * source_size + line - head) / weight")
    draws = (
        skew_safe_join(cumulative, source_offsets, "source_number")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .select("entry", "source_number", "size", finish_time.alias("finish"))
    )
    totals = {"mix_words": F.col("size")}
    return with_running_totals(draws, ["finish", "source_number"], totals, materialize)
