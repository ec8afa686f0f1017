"""Mix data sources according to target weights, with a cap on epochs per source.

Uses only built-in Spark functions. The plan is computed from three narrow columns and has one row
per source. Applying it is a lookup join, which shuffles no text as long as the plan is small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import join_null_safe, join_salted
from rosterlake.operators.ranking import with_positions
from rosterlake.sources.workspace import store

MAX_EPOCHS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCE_KEY = ["source"]

# Bucket documents by this many high bits of ``draw`` to avoid sorting a whole source at once.
_BAND_BITS = 12


def measure(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size`` (word count of ``text``, 0 for null) and ``draw`` (a seeded sampling hash)."""
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "long"
    )
    return docs.withColumns(
        {"size": n_words, "draw": F.xxhash64(F.lit(seed), "doc_id", "text")}
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Compute a sampling plan for each ``source`` from the output of ``measure``.

    Allocates ``budget`` times the total word count in proportion to ``weight`` in ``weights``.
    Null is treated as a regular source. Sources without a positive weight get no allocation, and
    multiple weights for a source are summed. Each source is capped at ``max_epochs`` times its
    size, so the mix may fall short of the budget.

    Returns one row per source: ``source_size``, ``target``, the ``whole_epochs`` applied to every
    document, and ``cutoff``, the highest ``draw`` sampled for one extra epoch. The sampled word
    count is within half a document of the target. ``doc_stats`` is scanned several times.
    """
    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = store(
        join_null_safe(sizes, source_weights, _SOURCE_KEY, "left").fillna(0, "weight")
    )
    targets = _allocate_budget(sources, budget, max_epochs).selectExpr(
        "source",
        "source_size",
        "target",
        "int(ifnull(floor(try_divide(target, source_size)), 0)) AS whole_epochs",
    )
    return store(
        join_null_safe(
            targets, _compute_sampling_cutoffs(doc_stats, targets), _SOURCE_KEY, "left"
        )
    )


def with_repeats(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``repeats`` and ``taken`` (words sampled) to each document.

    Rows with the same id and text have the same sampling hash, and so the same repeat count.
    """
    plan_columns = [name for name in plan.columns if name != "source"]
    return (
        join_salted(
            doc_stats.drop(*plan_columns),
            plan,
            _SOURCE_KEY,
            "inner",
            spread_by=["draw"],
        )
        .withColumn("repeats", F.expr("whole_epochs + if(draw <= cutoff, 1, 0)"))
        .withColumn("taken", F.col("size") * F.col("repeats"))
        .drop("whole_epochs", "cutoff", "draw")
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Resample documents using ``plan_mix``, with one row per repeat and a 1-based ``epoch``."""
    doc_stats = measure(
        docs.select("doc_id", "text", "source", F.struct("*").alias("row")), seed
    )
    plan = plan_mix(
        store(doc_stats.select("source", "size", "draw")), weights, budget, max_epochs
    )
    sampled_docs = with_repeats(doc_stats, plan).filter("repeats > 0")
    repeated_docs = sampled_docs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "repeats"))
    )
    columns = (F.col("row")[name].alias(name) for name in docs.drop("epoch").columns)
    return repeated_docs.select(*columns, "epoch")


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign weights from ``cycle`` to sources round-robin, in code point order with null last."""
    sort_order = F.asc_nulls_last("source")
    sources = docs.select("source").distinct().orderBy(sort_order)
    bucketed = store(sources.withColumn("band", F.spark_partition_id()))
    ranked = with_positions(bucketed, [], F.col("band"), [sort_order])
    weight = F.lit([float(weight) for weight in cycle])[
        F.col("rows_before") % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by capped water-filling: ``target = min(weight * level, cap)``.

    Each iteration clamps the sources that have reached their cap and redistributes the excess to
    the others, which raises the level. Only four aggregates are collected per iteration.
    """
    cap = F.col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * level >= cap
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = max(level, (budget * total_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _compute_sampling_cutoffs(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the sampling hash cutoff that fills each source's final, partial epoch."""
    sizes_by_hash = doc_stats.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    bucket = F.shiftright("draw", 64 - _BAND_BITS)
    ranked = with_positions(sizes_by_hash, _SOURCE_KEY, bucket, ["draw"], F.col("size"))
    within_target = "rows_before + size / 2 < target - whole_epochs * source_size"
    sampled = join_salted(
        ranked, targets, _SOURCE_KEY, "left_semi", within_target, skewed_like=doc_stats
    )
    return sampled.groupBy("source").agg(F.max("draw").alias("cutoff"))
