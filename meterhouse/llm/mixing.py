"""Mix data sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time
is its source's cumulative word count, including the document, divided by the source's target. All
queues are merged by finish time and truncated at the budget, so the target proportions hold in every
contiguous segment of the mix as well as overall.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm.steps import deduplicate_by_key, row_key, materialize, stores_result
from meterhouse.operators.joins import broadcast_if_small, lookup_join
from meterhouse.session import shuffle_partitions

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence of weights is assigned
    round-robin to the sources in code point order, nulls last. ``budget`` is the size of the mix as a
    multiple of the total word count. Each document is sampled at most ``max_epochs`` times, and ``seed``
    determines the shuffle order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a budget that aren't negative, and at least one epoch"
            )

    def weight(self) -> Column:
        """Return a column expression for each source's weight. Expects a DataFrame with one row per source."""
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(F.col("source").eqNullSafe(source), float(weight))
                for source, weight in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        source_index = (
            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        )
        return F.get(
            F.lit([float(weight) for weight in self.weights]),
            source_index % len(self.weights),
        )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the sampling plan for each input row of ``doc_id``, ``source`` and ``text``.

    The result has ``doc_id``, ``source``, the document's ``size`` in words, its source's ``source_size``
    and ``target``, the word offsets of its copies in the mix (``positions``) and the number of words
    sampled from it (``taken``).

    Documents are never truncated, and the mix never exceeds its budget. Null and blank texts have
    size 0 and are not sampled. A null source is treated as its own source, duplicate rows are separate
    documents, and ``doc_id`` may be null. Ties in finish time are broken by source. Other columns are
    ignored, empty input produces empty output, and results are deterministic regardless of partitioning.
    """
    return _plan_mix(docs, recipe).selectExpr(
        "row_key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "positions",
        "size * size(positions) AS taken",
    )


def mixed_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the mix planned by ``mix_sources``: one row per sampled copy, with all input columns, in mix order.

    Rows with the same id, source and text are all represented by one of them.
    """
    plan = _plan_mix(docs, recipe)
    keyed_docs = docs.select(F.struct("*").alias("document"), row_key("source", "text"))
    if not plan.filter("repeat > 1").isEmpty():
        keyed_docs = deduplicate_by_key(keyed_docs)
    # Materialize the sampled rows to free the join's shuffle files before the sort writes its own.
    sampled = materialize(
        keyed_docs.join(plan.filter("size(positions) > 0"), "row_key").select(
            "document", "positions"
        )
    )
    return (
        sampled.select("document", F.explode("positions").alias("position"))
        .orderBy("position")
        .select("document.*")
    )


def source_targets(doc_sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` word count from rows of ``source`` and ``size``.

    The budget is allocated by weight, and any excess over a source's ``max_epochs`` cap is redistributed
    to the others by weight (water-filling). Sources saturate in order of capacity per unit weight, so
    running sums in that order give the final words per unit weight without iterating. The window
    functions process only one row per source.
    """
    window_prefix = "ORDER BY try_divide(room, weight), source ROWS BETWEEN"
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", recipe.weight())
        .selectExpr(
            "*", f"IF(weight > 0, source_size * {recipe.max_epochs}, 0) AS room"
        )
        .selectExpr(
            "*",
            f"sum(source_size) OVER () * {float(recipe.budget)}D AS budget",
            f"sum(room) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) - room AS filled",
            f"sum(weight) OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING) AS open_weight",
        )
        .selectExpr(
            "*",
            "coalesce(max(try_divide(budget - filled, open_weight)) OVER (), 0) AS words_per_weight",
        )
        .selectExpr(
            "source", "source_size", "least(room, weight * words_per_weight) AS target"
        )
    )


@stores_result
def _plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Build the mix plan, one row per document. Texts are read once; only their word counts are used downstream."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.groupBy(row_key("source", "text"), "source", word_count.alias("size"))
        .count()
        .selectExpr(
            "row_key", "source", "size", "explode(sequence(1L, count)) AS repeat"
        )
    )
    targets = materialize(source_targets(doc_sizes, recipe))
    total_words = targets.agg(F.sum("source_size")).first()[0] or 0
    docs_with_targets = lookup_join(
        doc_sizes, targets, ["source"], "row_key", nulls_match=True
    )

    num_ranges = shuffle_partitions(docs.sparkSession) * _RANGES_PER_PARTITION
    queued = materialize(
        _with_finish_times(
            docs_with_targets, recipe, max(total_words / num_ranges, 1.0)
        )
    )
    # The word rate is constant until virtual time 1 and declines afterwards, so later ranges cover longer intervals.
    bucketed = queued.withColumn("range", F.floor(F.log1p("finish") * num_ranges))
    merged = _with_cumulative_size(bucketed, [], ["finish", "source"])
    positions = (
        merged.filter(
            F.col("words_before") + F.col("size") <= total_words * recipe.budget
        )
        .groupBy("row_key", "repeat")
        .agg(F.sort_array(F.collect_list("words_before")).alias("positions"))
    )
    return docs_with_targets.join(positions, ["row_key", "repeat"], "left").withColumn(
        "positions", F.coalesce("positions", F.array())
    )


def _with_finish_times(
    docs_with_targets: DataFrame, recipe: MixConfig, words_per_range: float
) -> DataFrame:
    """Compute a finish time per document for each epoch its source's target requires. The target is met at time 1."""
    last_epoch = f"least(floor(target / source_size), {recipe.max_epochs - 1})"
    shuffled = (
        docs_with_targets.filter("size > 0 AND target > 0")
        .selectExpr("*", f"explode(sequence(0L, {last_epoch})) AS epoch")
        .withColumn("lot", F.xxhash64(F.lit(recipe.seed), "epoch", "row_key", "repeat"))
        .withColumn(
            "range",
            F.floor(
                (F.col("lot") / 2.0**64 + 0.5) * F.col("source_size") / words_per_range
            ),
        )
    )
    return _with_cumulative_size(
        shuffled, ["source", "epoch"], ["lot", "row_key", "repeat"]
    ).selectExpr(
        "row_key",
        "repeat",
        "source",
        "size",
        "(epoch * source_size + words_before + size) / target AS finish",
    )


def _with_cumulative_size(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``words_before``, the exclusive running sum of ``size`` within each group.

    ``range`` must be non-decreasing when sorted by ``order_cols``. Each range is sorted independently and
    only the range totals go through a group-wide window, so even a heavily skewed group is distributed
    across all tasks.
    """
    keyed = df.withColumn("place", F.struct(*group_cols, "range"))
    group_window = Window.partitionBy(
        *(f"place.{name}" for name in group_cols)
    ).orderBy("place.range")
    offsets = (
        keyed.groupBy("place")
        .agg(F.sum("size").alias("words"))
        .select(
            "place",
            (F.sum("words").over(group_window) - F.col("words")).alias("offset"),
        )
    )
    range_window = (
        Window.partitionBy("place")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        keyed.repartitionByRange("place")
        .withColumn("words_in_range", F.sum("size").over(range_window) - F.col("size"))
        .join(broadcast_if_small(materialize(offsets)), "place")
        .select(
            *df.columns,
            (F.col("offset") + F.col("words_in_range")).alias("words_before"),
        )
    )
