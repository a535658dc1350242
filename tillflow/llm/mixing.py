"""Mix sources to target weights using Pareto order sampling.

Each source gets a target word count. Its documents are first repeated as many full times as fit the
target. For the remainder, each document has an inclusion probability proportional to its priority,
and those that reach 1 are always selected. The others are ranked by random odds divided by
inclusion odds, and selected in that order until the sample size is reached. See Rosen, "On sampling
with probability proportional to size" (1997). The sample size is measured in words rather than
documents to match the targets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillflow.llm.frames import (
    constant_array,
    drop_null_ids,
    quoted,
    unique_column_name,
    stored,
    uniform,
    text_or_empty,
)
from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import running_total

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Quantize priorities to this many steps per doubling to limit the priority classes per source.
PRIORITY_STEPS = 8


def _source_key() -> Column:
    """Return a non-null string key that sorts sources by code point, with the null source last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def cycled_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = drop_null_ids(docs).select(
        "source", _source_key().alias("key"), lit(1).alias("one")
    )
    ranked = running_total(sources.distinct(), "one", ["key"])
    index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", get(constant_array(weights, "double"), index).alias("weight")
    )


def _sampling_units(docs: DataFrame, priority: Column | None) -> DataFrame:
    """Aggregate to one row per id, with its source, word count and priority class."""
    doc_stats = drop_null_ids(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        _source_key().alias("source_key"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).alias("size"),
        lit(priority).cast("double").alias("priority"),
    )
    units = doc_stats.groupBy("doc_id").agg(
        F.min("source_key").alias("source_key"),
        F.sum("size").alias("size"),
        F.max("priority").alias("priority"),
    )
    raw_priority = log2(col("size") + 2) if priority is None else col("priority")
    valid_priority = when(
        (raw_priority > 0) & (raw_priority < float("inf")), raw_priority
    ).otherwise(1.0)
    step = F.round(log2(valid_priority) * PRIORITY_STEPS).cast("int").alias("step")
    return units.select("doc_id", "size", struct("source_key", step).alias("class"))


def _allocate_source_targets(
    classes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate word targets by weight, redistributing excess until no source exceeds its cap."""
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    sizes = classes.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = stored(
        sizes.join(source_weights, "source_key", "left").withColumn("weight", weight)
    )

    cap = col("source_size") * max_copies
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (share * total_words - capped_words) / uncapped_weight)
            <= scale
        ):
            target = least(col("weight") * scale, cap.cast("double"))
            return sources.select("source_key", "source_size", target.alias("target"))
        scale = next_scale


def _sampling_design(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each class's full copy count, inclusion probability and source sample size."""
    by_source = Window.partitionBy("source_key")
    priority = F.pow(2.0, col("step") / PRIORITY_STEPS)
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - col("whole") * col("source_size")

    # If all higher-priority classes had inclusion probability 1, the rest would get this factor
    # times their priority. The actual factor is the maximum of these candidates.
    words_above = F.sum("words").over(by_source.orderBy(desc("step"))) - col("words")
    factor = try_divide(
        remainder - words_above,
        F.sum(priority * col("words")).over(by_source.orderBy("step")),
    )
    inclusion = least(
        coalesce(F.max("factor").over(by_source), lit(0.0)) * priority, lit(1.0)
    )

    guaranteed_words = F.sum(
        when(col("inclusion") >= 1, col("words")).otherwise(0)
    ).over(by_source)
    return (
        classes.join(targets, "source_key")
        .withColumn("whole", full_copies)
        .withColumn("factor", factor)
        .withColumn("inclusion", inclusion)
        .select(
            *("class", "source_size", "target", "whole", "inclusion"),
            (remainder - guaranteed_words).alias("draw_words"),
            (col("source_size") - guaranteed_words).alias("open_words"),
            ceil(sqrt(F.sum("units").over(by_source))).alias("buckets"),
        )
    )


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _draw_sample(units: DataFrame, seed: int) -> DataFrame:
    """Flag a unit as ``drawn`` if its cumulative word midpoint is below its source's sample size.

    A source of n units is split by rank range into about sqrt(n) buckets. Running totals are
    computed per bucket and offset by the preceding buckets, so no task sorts a whole source.
    """
    rank = _odds(uniform(seed, "doc_id")) / _odds(col("inclusion"))
    # Scaled by the source's mean odds, a rank approximates the odds of a uniform random variable.
    scaled_rank = col("rank") * _odds((col("draw_words") + 1) / (col("open_words") + 2))
    bucket = floor(scaled_rank / (1 + scaled_rank) * col("buckets"))
    ranked = units.withColumns({"source_key": col("class.source_key"), "rank": rank})
    ranked = ranked.withColumn("bucket", bucket)

    bucket_keys = ["source_key", "bucket"]
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("bucket")
    )
    bucket_totals = ranked.groupBy(*bucket_keys).agg(F.sum("size").alias("words"))
    offsets = bucket_totals.select(
        *bucket_keys, (cumulative_words - col("words")).alias("shift")
    )
    running_size = F.sum("size").over(
        Window.partitionBy(*bucket_keys).orderBy("rank", "doc_id")
    )
    midpoint = col("shift") + running_size - col("size") / 2
    is_drawn = (midpoint < col("draw_words")).alias("drawn")
    return ranked.join(offsets, bucket_keys).select(*units.columns, is_drawn)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words, including
    repeats), ``copies`` and ``inclusion`` (the probability of one copy beyond the full copies).

    A budget of ``share`` times the total word count is split across sources by ``weights``
    (``source``, ``weight``), with each source capped at ``max_copies`` times its size. Each source
    is within half a document of its target. Null is treated as a regular source, and a source
    without a weight is not sampled. ``priority`` defaults to the logarithm of the size, which
    slightly favours full texts over fragments; values that are not positive and finite are treated
    as 1. Null and empty texts have size 0. Rows with the same id form one unit with their sizes
    summed, rank ties go to the smaller id, and results are deterministic.
    """
    units = stored(_sampling_units(docs, priority))
    totals = units.groupBy("class").agg(
        F.sum("size").alias("words"), count("*").alias("units")
    )
    classes = stored(totals.select("*", "class.*"))
    design = stored(
        _sampling_design(
            classes, _allocate_source_targets(classes, weights, share, max_copies)
        )
    )

    joined = lookup_join(units, design, "class")
    needs_sampling = (col("inclusion") > 0) & (col("inclusion") < 1)
    deterministic_units = joined.filter(~needs_sampling).withColumn(
        "drawn", col("inclusion") >= 1
    )
    copies = (col("whole") + col("drawn").cast("int")).cast("int")
    return deterministic_units.unionByName(
        _draw_sample(joined.filter(needs_sampling), seed)
    ).select(
        *("doc_id", "size", "source_size", "target"),
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "inclusion",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as many times as the plan specifies, preserving its columns and id."""
    id_col = unique_column_name(docs, "planned_id")
    copies_col = unique_column_name(docs, "copies")
    selected = (
        plan.filter("copies > 0").select("doc_id", "copies").toDF(id_col, copies_col)
    )
    joined = docs.join(selected, col("doc_id") == col(id_col))
    repeated = joined.withColumn(copies_col, explode(sequence(lit(1), copies_col)))
    return repeated.select(*map(quoted, docs.columns))
