"""Mix sources by target weight into shards that are each an unbiased random sample of the mix.

Each source's documents are shuffled and sampled, over multiple passes if needed, until the source
reaches its target word count. The sampled rows are grouped into blocks, giving each source an exact
block quota. A tree of hypergeometric draws splits the quotas across shards. Each shard then takes
its own slice of a permutation of each source's blocks and shuffles the rows locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    xxhash64,
)

from tillhouse.functions.aggregates import row_count
from tillhouse.llm import arrays
from tillhouse.llm.corpus import (
    doc_id,
    read_documents,
    row_key,
    text_or_empty,
    unique_column_name,
)
from tillhouse.operators.frames import literal_frame, spread
from tillhouse.operators.joins import null_safe_join, lookup_join
from tillhouse.workspace import materialize, delete_materialized, get_shuffle_partitions

WEIGHTS, BUDGET, MAX_PASSES = (5, 2, 1), 1.5, 2
# The sources table is collected and broadcast, so reject corpora with more sources than this.
MAX_SOURCES = 200_000

# NumPy's hypergeometric sampler needs a population under one billion. Above this count, the block size is increased.
_MAX_BLOCKS = 500_000_000
_RANGE_FACTOR = 16
_SOURCES_SCHEMA = "source string, source_no int, source_size bigint, target double, units bigint, passes bigint, extra_words bigint"

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Row selection and shard assignments for a mix, computed before any text is shuffled into shards.

    ``sizes`` has one row per input row: ``identity``, ``doc_id``, ``size`` in words, ``source_size`` and
    ``target``. ``draws`` has one row per sampled occurrence: ``identity``, ``shard`` and ``shuffle_key``.
    """

    docs: DataFrame
    sizes: DataFrame
    draws: DataFrame
    shards: int

    def documents(self) -> DataFrame:
        """Return the sampled rows, including repeats, with the input schema and one shuffled partition per shard."""
        temp_cols = key_col, shard_col, sort_col = [
            unique_column_name(self.docs, name)
            for name in ("identity", "shard", "shuffle_key")
        ]
        sampled = self.docs.withColumn(key_col, row_key(self.docs)).join(
            self.draws.toDF(*temp_cols), key_col
        )
        return (
            sampled.repartitionById(self.shards, shard_col)
            .sortWithinPartitions(sort_col)
            .drop(*temp_cols)
        )

    def accounts(self) -> DataFrame:
        """Return ``sizes`` with each row's sampled word count, including repeats, in ``taken``."""
        draw_counts = self.draws.groupBy("identity").agg(row_count().alias("times"))
        sampled_words = col("size") * coalesce("times", lit(0))
        return (
            lookup_join(self.sizes, draw_counts, "identity")
            .withColumn("taken", sampled_words)
            .drop("identity", "times")
        )


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def plan_source_mix(
    docs: DataFrame,
    weights: Weights = WEIGHTS,
    budget: float = BUDGET,
    max_passes: int = MAX_PASSES,
    shards: int | None = None,
    block_rows: int = 8,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, sampling each row at most ``max_passes`` times.

    ``weights`` is either a mapping from source to weight (missing sources get zero) or a sequence cycled
    over the sources in code point order. Documents are never split, so a source may miss its target by up
    to half a document. Row selection is deterministic for a given input and seed. ``shards`` defaults to
    the number of shuffle partitions.

    Null is treated as its own source and sorts last. Null and empty texts count as zero words, and a source
    with no words contributes no rows. Exact duplicate rows are selected or skipped together. Null ids and
    extra columns need no special handling. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    shards = shards or get_shuffle_partitions(docs.sparkSession)
    source = col("source").cast("string")
    sizes = spread(docs).select(
        row_key(docs).alias("identity"), doc_id(), source, word_count().alias("size")
    )
    sizes = materialize(sizes, "word-counts")
    units = materialize(
        sizes.groupBy("source", "identity").agg(F.sum("size").alias("words")),
        "mix-units",
    )
    sources = broadcast(_plan_sources(units, weights, budget, max_passes))
    ranked = materialize(
        _rank(null_safe_join(units, sources, "source"), seed), "ranked-units"
    )
    delete_materialized(units)

    draw_counts = dict(ranked.groupBy("source_no").agg(F.sum("times")).collect())
    block_rows = max(block_rows, math.ceil(sum(draw_counts.values()) / _MAX_BLOCKS))
    quotas = np.array(
        [
            -(-draw_counts.get(i, 0) // block_rows)
            for i in range(max(draw_counts, default=0) + 1)
        ]
    )
    blocks = spark.range(shards).mapInArrow(
        partial(_assign_shard_blocks, quotas=quotas, shards=shards, seed=seed),
        "source_no int, block bigint, shard int",
    )
    draws = ranked.withColumn("pass", explode(sequence(lit(0), col("times") - 1)))
    draws = draws.withColumn("block", expr(f"(pass * units + rank) div {block_rows}"))
    shuffle_key = xxhash64("identity", "pass", lit(seed)).alias("shuffle_key")
    draws = draws.join(blocks.hint("merge"), ["source_no", "block"]).select(
        "identity", "shard", shuffle_key
    )
    sizes = null_safe_join(sizes, sources, "source").select(
        "identity", "doc_id", "size", "source_size", "target"
    )
    return MixPlan(docs, sizes, draws, shards)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, source size, source target and sampled word count for the default mix."""
    return plan_source_mix(read_documents(spark, data_dir)).accounts()


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each share and redistributing the excess to the others."""
    shares = [Fraction(0)] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    for i in sorted(
        np.flatnonzero(weights), key=lambda i: Fraction(caps[i]) / Fraction(weights[i])
    ):
        shares[i] = min(
            remaining * Fraction(weights[i]) / remaining_weight, Fraction(caps[i])
        )
        remaining = remaining - shares[i]
        remaining_weight = remaining_weight - Fraction(weights[i])
    return shares


def compute_shard_quota(
    quotas: np.ndarray, shard: int, shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all preceding shards and to this shard.

    Each node of a binary tree over the shards samples its left subtree's blocks without replacement. The
    draw is seeded by the node's shard range, so shards traverse the tree independently with consistent results.
    """
    low = 0
    high = shards
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total_blocks * middle // shards - total_blocks * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def _plan_sources(
    units: DataFrame, weights: Weights, budget: float, max_passes: int
) -> DataFrame:
    """Compute each source's target word count as full ``passes`` plus a remainder of ``extra_words``."""
    totals = units.groupBy("source").agg(
        F.sum("words").alias("words"), row_count().alias("units")
    )
    totals = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources")
    if isinstance(weights, Mapping):
        weights = [weights.get(row.source, 0) for row in totals]
    weights, sizes = list(islice(cycle(weights), len(totals))), [
        row.words for row in totals
    ]
    if len(weights) < len(totals) or min([budget, max_passes, *weights]) < 0:
        raise ValueError(
            "A mix needs weights, and neither they nor its budget or passes may be negative"
        )
    targets = allocate_capped_shares(
        Fraction(budget) * sum(sizes), weights, [max_passes * size for size in sizes]
    )
    rows = [
        (
            row.source,
            source_no,
            row.words,
            float(target),
            row.units,
            *divmod(round(target), max(row.words, 1)),
        )
        for source_no, (row, target) in enumerate(zip(totals, targets))
    ]
    return literal_frame(units.sparkSession, rows, _SOURCES_SCHEMA)


def _rank(units: DataFrame, seed: int) -> DataFrame:
    """Return the sampled units with their random ``rank`` within the source and their draw count (``times``).

    Each source is hash-partitioned into ranges whose size grows with the square root of its unit count,
    which keeps both the size and the number of ranges small.
    """
    sort_key = xxhash64("identity", lit(seed))
    units = units.withColumns(
        {"lot": sort_key, "range": pmod(sort_key, ceil(sqrt("units") / _RANGE_FACTOR))}
    )
    preceding_window = (
        Window.partitionBy("source_no")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = units.groupBy("source_no", "range").agg(
        F.sum("words").alias("words"), row_count().alias("units")
    )
    prefix_sums = [
        coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"{name}_before")
        for name in ("words", "units")
    ]
    units_with_offsets = units.join(
        range_totals.select("source_no", "range", *prefix_sums), ["source_no", "range"]
    )
    schema = (
        units.select("identity", "source_no", "units")
        .schema.add("rank", "long")
        .add("times", "long")
    )
    return (
        units_with_offsets.groupBy("source_no", "range")
        .applyInArrow(_rank_range, schema)
        .filter("times > 0")
    )


def _rank_range(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("lot", "ascending"), ("words", "ascending")])
    range_info = rows.slice(0, 1).to_pylist()[0]
    in_partial_pass = _select_within_budget(
        rows["words"].to_numpy(), range_info["extra_words"] - range_info["words_before"]
    )
    # Rank units in the final partial pass first so that each source's draws are numbered contiguously.
    order = np.argsort(~in_partial_pass, kind="stable")
    ranked = rows.select(["identity", "source_no", "units"]).take(order)
    ranked = ranked.append_column(
        "rank", pa.array(range_info["units_before"] + np.arange(len(order)))
    )
    return ranked.append_column(
        "times", pa.array(range_info["passes"] + in_partial_pass[order])
    )


def _select_within_budget(word_counts: np.ndarray, word_budget: int) -> np.ndarray:
    """Greedily select units that fit, then add the smallest remaining one if that gets closer to ``word_budget``.

    If the budget exceeds half the total, select the units to exclude instead, so the final pick has many candidates.
    """
    if word_budget <= 0 or word_budget >= word_counts.sum():
        return np.full(len(word_counts), word_budget > 0)
    if 2 * word_budget > word_counts.sum():
        return ~_select_within_budget(word_counts, word_counts.sum() - word_budget)
    selected = np.zeros(len(word_counts), bool)
    for i, size in enumerate(word_counts.tolist()):
        if size <= word_budget:
            selected[i], word_budget = True, word_budget - size
    smallest_index = np.flatnonzero(~selected)[word_counts[~selected].argmin()]
    selected[smallest_index] = word_counts[smallest_index] < 2 * word_budget
    return selected


def _assign_shard_blocks(
    batches: Iterator[pa.RecordBatch], quotas: np.ndarray, shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's blocks, permuting each source's blocks with a random stride coprime to its block count."""
    shifts, strides = np.random.default_rng(seed).integers(
        1, _MAX_BLOCKS, (2, len(quotas))
    )
    strides = np.array(
        [_next_coprime(stride, max(quota, 1)) for stride, quota in zip(strides, quotas)]
    )
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        offsets, shard_quotas = compute_shard_quota(quotas, shard, shards, seed)
        sources = np.repeat(np.arange(len(quotas), dtype=np.int32), shard_quotas)
        blocks = (
            arrays.span_indices(offsets, shard_quotas) * strides[sources]
            + shifts[sources]
        ) % quotas[sources]
        yield pa.record_batch(
            {
                "source_no": sources,
                "block": blocks,
                "shard": np.full(len(blocks), shard, np.int32),
            }
        )


def _next_coprime(start: int, modulus: int) -> int:
    return next(
        candidate
        for candidate in count(int(start))
        if math.gcd(candidate, modulus) == 1
    )
