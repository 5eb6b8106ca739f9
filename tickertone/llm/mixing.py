"""Mix sources to target weights with systematic sampling, using only Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickertone.llm.relational import (
    prepare_shuffle_hash_join,
    look_up,
    with_running_total,
)
from tickertone.runtime import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Expected copy counts are fixed-point integers, so their sums are exact in any order.
_COPY_SCALE = 10**9


@dataclass(frozen=True)
class Mix:
    """Sampling weights and limits for mixing sources.

    ``weights`` is either a mapping, where missing sources get weight 0, or a sequence that is
    cycled over the sources in code point order, with the null source last. The total target is
    ``budget`` times the corpus word count. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mix needs weights and a budget of 0 or more, and 1 epoch or more."
            )


def plan_mix(
    docs: DataFrame,
    mix: Mix,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the sampling plan for each row: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``, ``copies``, and a ``row_hash`` that identifies the row. Sizes are word counts.

    Within a source, expected copy counts are accumulated from one random offset, and a document is
    sampled once for each integer its interval covers. Documents are ordered by size, so the sampled
    word count differs from the target by less than the source's longest document. The result
    depends on the seed but not on the partitioning.

    Null or empty texts have size 0 and are never sampled. Null sources and null ids are treated as
    ordinary values. Duplicate rows are counted separately. Empty input returns no rows.
    """
    doc_stats = docs.select(*_planning_columns(id_column, text_column, source_column))
    keyed_stats = checkpoint(doc_stats.withColumn("key", monotonically_increasing_id()))
    return _with_copies(keyed_stats, mix).selectExpr(
        "doc_id",
        "origin.label AS source",
        "size",
        "source_size",
        "target",
        "copies",
        "row_hash",
    )


def mix_documents(
    docs: DataFrame,
    mix: Mix,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` samples it.

    Duplicate rows are sampled separately, so their source still meets its target. The texts are
    shuffled once; a table with duplicate rows is also checkpointed once to assign unique keys.
    """
    planning_columns = _planning_columns(id_column, text_column, source_column)
    rows = docs.select(struct("*").alias("row"), *planning_columns)
    rows = rows.withColumn("key", struct("doc_id", "row_hash"))
    keyed_stats = checkpoint(rows.drop("row"))
    if keyed_stats.groupBy("doc_id", "row_hash").count().filter("count > 1").count():
        rows = checkpoint(rows.withColumn("key", monotonically_increasing_id()))
        keyed_stats = checkpoint(rows.drop("row"))
    # The plan has a row for nearly every document, so it is never broadcast.
    plan = _with_copies(keyed_stats, mix).filter("copies > 0").select("key", "copies")
    plan = prepare_shuffle_hash_join(plan, ["key"], keyed_stats.count())
    return rows.join(plan, "key").select(inline(array_repeat("row", col("copies"))))


def _planning_columns(
    id_column: str, text_column: str, source_column: str
) -> list[Column]:
    """Return the per-row columns needed to build the sampling plan."""
    source = col(source_column).cast("string")
    return [
        col(id_column).alias("doc_id"),
        # Wrap the source in a struct so that joins are null-safe and nulls sort last.
        struct(source.isNull().alias("is_null"), source.alias("label")).alias("origin"),
        coalesce(regexp_count(text_column, lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        xxhash64(id_column, text_column, source_column).alias("row_hash"),
    ]


def _with_copies(keyed_stats: DataFrame, mix: Mix) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to checkpointed stats with a unique ``key``.

    The key breaks ties between duplicate rows, so a large group of them is summed across tasks.
    """
    totals = F.sum("size").alias("source_size"), count("*").alias("n_rows")
    sources = _with_targets(checkpoint(keyed_stats.groupBy("origin").agg(*totals)), mix)

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0)
    expected_df = look_up(keyed_stats, sources, "origin", "n_rows").withColumns(
        {
            "expected": F.round(rate * _COPY_SCALE).cast("decimal(20,0)"),
            "lot": xxhash64("row_hash", lit(mix.seed)),
        }
    )
    order_by = ["size", "lot", "key"]
    cumulative_df = with_running_total(
        expected_df, "so_far", col("expected"), order_by, ("origin",)
    )
    end = col("so_far") + pmod(xxhash64("origin", lit(mix.seed)), lit(_COPY_SCALE))
    copies = _whole_copies(end) - _whole_copies(end - col("expected"))
    return cumulative_df.withColumn("copies", copies.cast("int"))


def _whole_copies(scaled_copies: Column) -> Column:
    return call_function("div", scaled_copies, lit(_COPY_SCALE))


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        label = col("origin.label")
        cases = (
            when(label.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_running_total(sources, "rank", lit(1), ["origin"])
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _with_targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Compute source targets by water-filling until the uncapped sources exhaust the budget."""
    sources = checkpoint(_with_weights(sources, mix.weights))
    weight = col("weight")
    cap = col("source_size") * float(mix.max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining = F.sum("source_size") * mix.budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = least(weight * level, cap).alias("target")
            return sources.select("origin", "source_size", "n_rows", target)
        level = next_level
