"""Weighted source mixing by Pareto order sampling, using only DataFrame expressions.

Each source first contributes as many full copies as fit in its target. The remainder is sampled
without replacement (Rosén, 1997): documents are ranked by random odds divided by their inclusion
odds, and the lowest ranks are selected. The sample size is fixed in words, the same unit as the
targets, so each source is within half a document of its target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from policylake.llm.corpus import (
    MAX_BROADCAST_IDS,
    WORD_PATTERN,
    quoted_columns,
    read_table,
    texts,
)
from policylake.operators.ordered import (
    aggregate_over_key,
    running_count,
    running_sum,
    with_window_measures,
)
from policylake.operators.skew import lookup_join
from policylake.sources.folders import staged


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling parameters for a mix.

    ``weights`` maps each included source to its weight, or is a sequence cycled over the sources in
    code point order, nulls last. The total budget is ``total_share`` times the corpus word count. No
    source or document appears more than ``max_copies`` times; the excess is redistributed by weight.
    A document's inclusion probability is proportional to its size raised to ``length_bias``.
    """

    weights: Sequence[float] | Mapping[str, float] = (3, 1, 2)
    total_share: float = 1.5
    max_copies: int = 2
    length_bias: float = 0.5
    seed: int = 0

    def weight(self, source: Column, position: Column) -> Column:
        if isinstance(self.weights, Mapping):
            weights = lit([float(weight) for weight in self.weights.values()])
            weights_by_source = map_from_arrays(lit(list(self.weights)), weights)
            return coalesce(try_element_at(weights_by_source, source), lit(0.0))
        weight_cycle = lit([float(weight) for weight in self.weights])
        return get(weight_cycle, ((position - 1) % len(self.weights)).cast("int"))


def build_mix_plan(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build a deterministic plan of how many copies of each document the mix includes.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the words
    ``taken``, ``source``, ``copies`` and the ``inclusion`` probability of the sampled copy.
    A null source forms its own stratum. Null or empty text has size 0 and is never sampled. Rank
    ties go to the lower id. Rows sharing a ``doc_id`` count as one document, with their sizes summed.
    Empty input produces empty output. Long texts are never truncated. Rows with a null id and
    extra columns are ignored.
    """
    # Build a null-safe join key that sorts the null source last.
    stratum = coalesce(concat(lit("0"), "source"), lit("1"))
    doc_sizes = staged(
        texts(docs, col("source").cast("string"))
        .select(
            "doc_id", "source", regexp_count("text", lit(WORD_PATTERN)).alias("size")
        )
        .groupBy("doc_id")
        .agg(F.min("source").alias("source"), F.sum("size").alias("size"))
        .withColumn("stratum", stratum)
    )
    quotas = staged(
        _allocate_quotas(
            doc_sizes, staged(_compute_source_targets(doc_sizes, config)), config
        )
    )

    size = col("size")
    inclusion = col("inclusion")
    inclusion_prob = least(lit(1.0), col("level") * size**config.length_bias)
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc_id"), 12) + 0.5
    ) / 2**52
    pareto_rank = try_divide(
        uniform_draw * (1 - inclusion), (1 - uniform_draw) * inclusion
    )
    ranked_docs = (
        lookup_join(doc_sizes, quotas, ["stratum"])
        .withColumn("inclusion", when(size > 0, inclusion_prob).otherwise(0.0))
        .withColumn("rank", coalesce(pareto_rank, lit(float("inf"))))
    )
    is_sampled = (inclusion > 0) & (col("words_so_far") - size / 2 <= col("rest"))
    return (
        with_window_measures(
            ranked_docs, ["stratum"], ["rank", "doc_id"], words_so_far=running_sum(size)
        )
        .withColumn(
            "copies", (col("whole_copies") + is_sampled.cast("int")).cast("int")
        )
        .withColumn("taken", col("copies") * size)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "copies",
            "inclusion",
        )
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's current and target word counts."""
    sources = staged(
        doc_sizes.groupBy("stratum", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("pool", lit(0))
    )
    source_size = col("source_size")
    weight = col("weight")
    weighted_sources = (
        with_window_measures(
            sources,
            ["pool"],
            ["stratum"],
            place=running_count(),
            all=aggregate_over_key(F.sum, source_size),
        )
        .withColumn("weight", config.weight(col("source"), col("place")))
        .withColumn("cap", source_size * config.max_copies)
        .withColumn("budget", col("all") * config.total_share)
    )
    (level,) = (
        _compute_water_fill_levels(weighted_sources, "pool")
        .select(coalesce(F.max("level"), lit(0.0)))
        .first()
    )
    return weighted_sources.select(
        "stratum", "source_size", least("cap", weight * level).alias("target")
    )


def _allocate_quotas(
    doc_sizes: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Split each target into ``whole_copies`` and a remainder (``rest``) to sample.

    ``level`` scales the inclusion probabilities so that the expected sample size is the remainder.
    """
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    quotas = targets.withColumn("whole_copies", whole_copies).withColumn(
        "rest", expr("greatest(target - whole_copies * source_size, 0)")
    )
    size_groups = (
        doc_sizes.groupBy("stratum", "size")
        .agg(F.sum("size").alias("cap"))
        .withColumn(
            "weight", col("cap") * greatest("size", lit(1)) ** config.length_bias
        )
    )
    budgets = quotas.selectExpr("stratum", "rest AS budget")
    levels = _compute_water_fill_levels(
        staged(size_groups.join(budgets, "stratum")), "stratum"
    )
    return quotas.join(levels, "stratum", "left").fillna({"level": 0.0})


def _compute_water_fill_levels(df: DataFrame, key: str) -> DataFrame:
    """Find the ``level`` at which ``min(cap, level * weight)`` sums to each key's ``budget``.

    Rows reach their caps in ``cap / weight`` order. Each prefix of capped rows gives a candidate
    level. Any prefix but the correct one underestimates it, so the maximum is the exact solution.
    """
    cap, weight = col("cap"), col("weight")
    running_totals = with_window_measures(
        df.filter(weight > 0).withColumn("full_at", cap / weight),
        [key],
        ["full_at"],
        caps=running_sum(cap),
        weights=running_sum(weight),
        all_weight=aggregate_over_key(F.sum, weight),
    )
    level = expr("(budget - caps + cap) / (greatest(all_weight - weights, 0) + weight)")
    return running_totals.groupBy(key).agg(F.max(level).alias("level"))


def apply_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Repeat each row of ``docs`` by its planned number of copies, preserving all columns."""
    copy_counts = staged(
        build_mix_plan(docs, config).filter("copies > 0").select("doc_id", "copies")
    )
    keyed_docs = docs.select("doc_id", struct(*quoted_columns(docs)).alias("row"))
    selected_docs = lookup_join(
        keyed_docs, copy_counts, ["doc_id"], max_rows=MAX_BROADCAST_IDS
    )
    return selected_docs.select(inline(array_repeat("row", col("copies"))))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mix plan for the ``documents`` table, cycling weights 3, 1, 2 over the sources."""
    return build_mix_plan(read_table(spark, data_dir, "documents"))
