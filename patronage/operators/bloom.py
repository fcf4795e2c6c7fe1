"""A Bloom filter on an incoming batch's keys, used to pre-filter a large table before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The top 21 bits of a key's hash select a 64-bit word, and four lower 6-bit fields each select a bit in it.
_WORD_INDEX_EXPR = "shiftrightunsigned(bloom_hash, 43) AS bloom_word"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(bloom_hash, {6 * field}) & 63))"
    for field in range(4)
)


def split_by_keys(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``target_df`` into rows whose key may be in ``batch_df`` and rows whose key definitely isn't.

    Only the filter's non-zero words are broadcast: at most one per batch key, and at most about
    two million. The false positive rate is about 1% for a batch of ten million keys. Larger
    batches produce more false positives, which affects performance but not correctness.
    """

    def with_bloom_columns(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("bloom_hash", F.xxhash64(*keys))
        return hashed.selectExpr(
            "*", _WORD_INDEX_EXPR, f"{_BIT_MASK_EXPR} AS bloom_mask"
        )

    bloom_filter = (
        with_bloom_columns(batch_df)
        .groupBy("bloom_word")
        .agg(F.bit_or("bloom_mask").alias("bloom_bits"))
    )
    probed = with_bloom_columns(target_df).join(
        F.broadcast(bloom_filter), "bloom_word", "left"
    )
    may_match = F.expr("(bloom_bits & bloom_mask) <=> bloom_mask")
    return probed.filter(may_match).select(*target_df.columns), probed.filter(
        ~may_match
    ).select(*target_df.columns)
