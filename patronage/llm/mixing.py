"""Mix sources according to target weights, with exact token budgets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.columns import (
    resolve_name_collisions,
    select_output_columns,
    word_count,
)
from patronage.llm.prefix_sums import build_slice_key, compute_slice_offsets, sum_before
from patronage.operators.ranking import with_rank
from patronage.session import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus size, with at most ``most_epochs`` epochs per source."""

    scale: float = 1.5
    most_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.scale < 0 or self.most_epochs < 1:
            raise ValueError("A mix needs a scale of 0 or more and at least one epoch.")


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``. Sources sort by code point, nulls last."""
    sources = with_rank(
        materialize(documents.select("source").distinct()), [F.asc_nulls_last("source")]
    )
    pattern_index = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source", F.get(F.lit(list(map(float, pattern))), pattern_index).alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    config: MixConfig = MixConfig(),
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the number of tokens sampled (``taken``).

    ``weights`` has the columns ``source`` and ``weight``. Each source's documents are ordered by a hash
    of their ``identity`` columns and sampled in full epochs, then in a partial epoch that stops exactly at
    the rounded target. At most one document per source is truncated, and the result is deterministic.

    A null source is treated as a regular source. Sources without a positive weight get no tokens. Null or
    negative sizes count as 0. Rows with duplicate or null ids are separate documents; rows with the same
    identity and size are ordered arbitrarily. Empty input returns no rows.
    """
    tokens_col, key_col, slice_col, quota_col = resolve_name_collisions(
        documents, "tokens", "key", "slice", "quota"
    )
    keyed = (
        documents.withColumn(tokens_col, F.greatest(size.cast("long"), F.lit(0)))
        .withColumn(key_col, F.xxhash64(F.lit(config.seed), *identity, tokens_col))
        .withColumn(
            slice_col, build_slice_key(documents.sparkSession, key_col, F.col("source"))
        )
    )
    slices = compute_slice_offsets(keyed, slice_col, tokens_col)
    sizes = slices.groupBy(F.col("slice.group").alias("source")).agg(
        F.sum("amount").alias("source_size")
    )
    quotas = slices.join(
        compute_source_targets(sizes, weights, config),
        F.col("slice.group").eqNullSafe(F.col("source")),
    )
    quotas = quotas.select(
        F.col("slice").alias(slice_col),
        F.struct("offset", "source_size", "target").alias(quota_col),
    )

    source_size = F.col(quota_col)["source_size"]
    target = F.col(quota_col)["target"]
    budget = F.round(target).cast("long")
    epoch_size = F.greatest(source_size, F.lit(1))
    remainder = budget % epoch_size
    tokens_before = F.col(quota_col)["offset"] + sum_before(
        tokens_col, [slice_col], [key_col, tokens_col]
    )
    partial_epoch_tokens = F.least(
        F.col(tokens_col), F.greatest(remainder - tokens_before, F.lit(0))
    )
    sampled_tokens = ((budget - remainder) / epoch_size).cast("long") * F.col(
        tokens_col
    ) + partial_epoch_tokens
    output_columns = {
        "size": F.col(tokens_col),
        "source_size": source_size,
        "target": target,
        "taken": sampled_tokens,
    }
    return select_output_columns(
        keyed.join(quotas, slice_col), documents, **output_columns
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add a ``target`` token count to a DataFrame of ``source`` and ``source_size``.

    Tokens are allocated in proportion to weight. Each source is capped at its epoch limit, and the excess
    is redistributed until no source exceeds its cap. Each iteration collects three sums to the driver.
    """
    weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        sizes.join(
            weights, F.col("source").eqNullSafe(F.col("weighed")), "left"
        ).select(
            "source",
            "source_size",
            F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"),
        )
    )
    token_cap = F.col("source_size") * float(config.most_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * tokens_per_weight > token_cap
        corpus_size, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, token_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_estimate = (
            (config.scale * corpus_size - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_estimate <= tokens_per_weight:
            return sources.select(
                *sizes.columns,
                F.least(token_cap, F.col("weight") * tokens_per_weight).alias("target")
            )
        tokens_per_weight = next_estimate


def mix_documents(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix, measured in words, with one row per document and zero-based ``epoch`` that samples it.

    The document that exhausts a source's budget is truncated after the last word that fits. Null and
    empty texts have no words and are dropped. Other edge cases are handled as in ``plan_mix``.
    """
    packed = documents.select(
        "doc_id",
        "source",
        "text",
        F.struct(F.col("*")).dropFields("text").alias("others"),
    )
    planned = plan_mix(
        packed, weights, word_count("text"), config, identity=("doc_id", "text")
    )
    remaining_by_epoch = F.sequence(F.col("taken"), F.lit(1), -F.col("size"))
    copies = planned.filter(F.col("taken") > 0).select(
        "*", F.posexplode(remaining_by_epoch).alias("epoch", "wanted")
    )
    truncated_text = F.regexp_substr(
        "text", F.format_string(r"^(?:\s*+\S++){%d}+", "wanted")
    )
    text = F.when(F.col("wanted") < F.col("size"), truncated_text).otherwise(
        F.col("text")
    )
    (epoch_col,) = resolve_name_collisions(documents, "epoch")
    unpacked = copies.select(
        "others.*", text.alias("text"), F.col("epoch").alias(epoch_col)
    )
    return select_output_columns(unpacked, documents, epoch=F.col(epoch_col))
