"""Resample sources to target weights using entropy balancing.

Among all sampling rates that meet each source's target word count, those closest in relative entropy to sampling
every document once form an exponential tilt: the odds of each possible copy of a document are multiplied by
``exp(tilt * size)``, with one tilt per source (Hainmueller, "Entropy Balancing for Causal Effects", 2012). The
tilts minimise a convex dual whose gradient is each source's expected word count minus its target. Each Newton
iteration is one aggregation over document sizes. The Hessian is diagonal because each document has one source.

Neither documents nor sources are collected to the driver, and no text is shuffled until documents are replicated.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    regexp_count,
    struct,
    when,
)

from stockstrata.llm.corpus import (
    deduplicate_by_id,
    stored,
    materialize_with_metrics,
    select_texts,
)
from stockstrata.operators.joins import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Round each source's rates in random batches of about this size, so a large source is spread across tasks.
DOCUMENTS_PER_BATCH = 2048

_MAX_ITERATIONS = 100


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return word counts for ``docs (doc_id, text, source)`` as ``(doc_id, source, size)``. Null text has size 0."""
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    return stored(
        select_texts(docs, source=col("source").cast("string")).select(
            "doc_id", "source", size.alias("size")
        )
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    most_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute a copy count for each document in ``sizes`` so that the mix matches ``weights (source, weight)``.

    ``budget`` times the total word count is allocated to the sources by weight. Each document is capped at
    ``most_copies`` copies, and any resulting shortfall is redistributed to the other sources. Returns ``(doc_id,
    source, size, source_size, target, rate, copies)``. Each source deviates from its target by at most half a
    document per batch. Copy counts are deterministic for a given input and ``seed``.

    Null is treated as a regular source. Sources without a positive weight and documents without words get no
    copies. Weights are summed if a source is listed more than once.
    """
    if budget < 0 or most_copies < 1:
        raise ValueError(
            "budget must not be negative, and most_copies must be at least 1"
        )
    # Wrap the source in a struct to make the join key null-safe.
    sizes = sizes.selectExpr("doc_id", "struct(source) AS origin", "size")
    size_counts = stored(
        sizes.groupBy("origin", "size").agg(count("*").alias("documents"))
    )
    weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        size_counts.groupBy("origin")
        .agg(
            expr("sum(size * documents) AS source_size"),
            expr(f"ceil(sum(documents) / {DOCUMENTS_PER_BATCH}) AS lots"),
        )
        .join(weights, "origin", "left")
        .withColumn("weight", expr("greatest(nanvl(weight, 0), 0)"))
    )
    source_tilts = _solve_tilts(
        size_counts, _with_targets(sources, budget, most_copies), most_copies
    )
    sampling_rates = lookup_join(sizes, source_tilts, ["origin"]).selectExpr(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        f"{_sampling_rate_sql(most_copies)} AS rate",
        f"pmod(xxhash64(doc_id, {seed}, 'lot'), lots) AS lot",
        f"(shiftrightunsigned(xxhash64(doc_id, {seed}), 12) + 0.5D) / {2**52} AS luck",
    )
    output_template = sampling_rates.drop("lot", "luck").withColumn("copies", lit(0))
    return sampling_rates.groupBy("source", "lot").applyInArrow(
        _round_batch_rates, output_template.schema.toNullable()
    )


def replicate_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count in ``plan``, adding or overwriting a one-based ``copy_no``."""
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return (
        rows.join(plan.filter("copies > 0").select("doc_id", "copies"), "doc_id")
        .selectExpr("row", "explode(sequence(1, copies)) AS copy_no")
        .select(col("row").withField("copy_no", col("copy_no")).alias("row"))
        .select("row.*")
    )


def _with_targets(sources: DataFrame, budget: float, most_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach capacity."""
    sources, metrics = materialize_with_metrics(sources, words=F.sum("source_size"))
    capacity = col("source_size") * float(most_copies)
    level = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * level >= capacity)
        aggregates = F.sum(when(is_capped, capacity)), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*aggregates).first()
        next_level = (
            (budget * metrics["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", least(col("weight") * level, capacity)
            ).drop("weight")
        level = next_level


def _sampling_rate_sql(most_copies: int) -> str:
    """Build the SQL for a document's expected copy count. At zero tilt it is 1, or 0.5 if ``most_copies`` is 1."""
    log_odds_offset = math.log(max(most_copies - 1, 1))
    return f"""CASE WHEN size = 0 OR target = 0 THEN 0D WHEN target >= {most_copies} * source_size THEN {most_copies}D
        ELSE {most_copies} / (1 + exp({log_odds_offset}D - tilt * size)) END"""


def _solve_tilts(
    size_counts: DataFrame, sources: DataFrame, most_copies: int
) -> DataFrame:
    """Add ``tilt`` using Newton's method, falling back to bisection if a step would leave the bracketing interval."""
    state = sources.selectExpr(
        "*", "0D AS tilt", "double('-inf') AS low", "double('inf') AS high"
    )
    for _ in range(_MAX_ITERATIONS):
        next_state = (
            size_counts.join(state, "origin")
            .withColumn("rate", expr(_sampling_rate_sql(most_copies)))
            .groupBy(*state.columns)
            .agg(
                expr("sum(rate * size * documents) - target AS gradient"),
                expr(
                    f"sum(rate * (1 - rate / {most_copies}) * size * size * documents) AS curvature"
                ),
            )
            .withColumns(
                {
                    "is_solved": expr("abs(gradient) <= greatest(0.25, 1e-9 * target)"),
                    "newton": expr("tilt - try_divide(gradient, curvature)"),
                    "low": expr("IF(gradient < 0, tilt, low)"),
                    "high": expr("IF(gradient > 0, tilt, high)"),
                }
            )
            .withColumn(
                "tilt",
                expr(
                    "IF(is_solved, tilt, IF(newton > low AND newton < high, newton, (low + high) / 2))"
                ),
            )
        )
        next_state, metrics = materialize_with_metrics(
            next_state, unsolved=count_if(~col("is_solved"))
        )
        state = next_state.select(*state.columns)
        if not metrics["unsolved"]:
            return state
    raise ArithmeticError(
        f"the rates have not settled after {_MAX_ITERATIONS} iterations"
    )


def _round_batch_rates(lot: pa.Table) -> pa.Table:
    """Round sampling rates to integer copy counts, greedily matching the batch's expected word count.

    Extra copies are assigned in Pareto sampling order, so a document's probability of being rounded up is roughly
    the fractional part of its rate (Rosén, "On sampling with probability proportional to size", 1997).
    """
    lot = lot.sort_by("doc_id")
    sizes, rates, draws = (lot[name].to_numpy() for name in ("size", "rate", "luck"))
    # Distributed floating-point sums vary slightly between runs, so round to keep the copy counts deterministic.
    fractions, copies = np.modf(rates.round(9))
    remaining_words = round(float(fractions @ sizes))
    indices = np.flatnonzero(fractions)
    indices = indices[
        np.argsort(
            draws[indices] / (1 - draws[indices]) * (1 / fractions[indices] - 1),
            kind="stable",
        )
    ]
    skipped = []
    for idx in indices:
        if sizes[idx] <= remaining_words:
            copies[idx] += 1
            remaining_words -= sizes[idx]
        else:
            skipped.append(idx)
    if (
        skipped
        and sizes[smallest_idx := min(skipped, key=sizes.item)] < 2 * remaining_words
    ):
        copies[smallest_idx] += 1
    return lot.drop_columns(["lot", "luck"]).append_column(
        "copies", pa.array(copies.astype(np.int32))
    )
