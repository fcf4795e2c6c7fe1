"""Document frequency of lines and elements within each host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.joins import filter_by_keys, salted_join
from patronage.session import materialize

_ITEM_KEYS = ["host", "hash"]
_PAIR_KEYS = ["content", "first"]


def find_recurring_hashes(outlines: DataFrame, min_documents: int) -> DataFrame:
    """Return the hashes that occur in at least ``min_documents`` distinct documents of a host.

    ``outlines`` has one row per document with ``host``, ``content`` and the array ``hashes``, and is
    read once. Documents with the same ``content`` count once. The result has ``host``, ``hash``, the
    number of ``documents`` containing the hash and their ``share`` of the host's documents.
    """
    # Append a null sentinel hash to every document, so its count is the host's total document count.
    exploded_hash = F.explode(
        F.array_append(F.array_distinct("hashes"), F.lit(None).cast("long"))
    )
    counts = materialize(
        outlines.select("host", "content", exploded_hash.alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count_distinct("content").alias("documents"))
        .filter(F.col("documents") >= min_documents)
    )
    host_sizes = counts.filter(F.col("hash").isNull()).select(
        "host", F.col("documents").alias("host_size")
    )
    joined = salted_join(
        counts.filter(F.col("hash").isNotNull()), host_sizes, "host", spread_by="hash"
    )
    return joined.select(
        "host",
        "hash",
        "documents",
        (F.col("documents") / F.col("host_size")).alias("share"),
    )


def find_near_duplicate_items(
    items: DataFrame,
    outlines: DataFrame,
    texts: DataFrame,
    shingles: Column,
    max_documents: int,
    min_similarity_pct: int,
) -> DataFrame:
    """Return the ``items`` that occur in at most ``max_documents`` documents after near-deduplication.

    An item's first document is the one with the smallest ``content``; it and its near duplicates count
    once. Two documents are near duplicates if both their length ratio and the Jaccard similarity of
    their shingles reach ``min_similarity_pct``. The length check eliminates most items, so few
    shingles are computed.

    ``items`` has ``host`` and ``hash``. ``outlines`` is as for :func:`find_recurring_hashes`, plus each
    document's ``length``. ``texts`` has ``doc_id``, ``content`` and the columns that ``shingles`` reads.
    """

    def get_items_within_limit(duplicates: DataFrame) -> DataFrame:
        counts = duplicates.groupBy(*_ITEM_KEYS, "documents").count()
        return counts.filter(
            F.col("documents") - F.col("count") <= max_documents
        ).select(*_ITEM_KEYS)

    if items.isEmpty():
        return items
    exploded = outlines.select(
        "host", "content", "length", F.explode("hashes").alias("hash")
    )
    occurrences = materialize(filter_by_keys(exploded, items, "content").distinct())
    first_docs = occurrences.groupBy(*_ITEM_KEYS).agg(
        F.count("*").alias("documents"),
        F.min("content").alias("first"),
        F.min_by("length", "content").alias("first_length"),
    )
    has_similar_length = 100 * F.least(
        "length", "first_length"
    ) >= min_similarity_pct * F.greatest("length", "first_length")
    other_docs = salted_join(occurrences, first_docs, _ITEM_KEYS, "content").filter(
        F.col("content") != F.col("first")
    )
    candidates = materialize(other_docs.filter(has_similar_length))
    pairs = materialize(
        salted_join(
            candidates, get_items_within_limit(candidates), _ITEM_KEYS, "content"
        )
        .select(*_PAIR_KEYS)
        .distinct()
    )

    content_keys = materialize(
        pairs.select(F.explode(F.array(*_PAIR_KEYS)).alias("content")).distinct()
    )
    shingled = filter_by_keys(texts, content_keys, "doc_id").select(
        "content", F.array_distinct(shingles).alias("shingles")
    )
    shingle_sets = materialize(shingled.dropDuplicates(["content"]))
    first_shingle_sets = shingle_sets.select(
        F.col("content").alias("first"), F.col("shingles").alias("first_shingles")
    )
    shingled_pairs = salted_join(pairs, first_shingle_sets, "first", "content").join(
        shingle_sets, "content"
    )
    intersection_size = F.size(F.array_intersect("shingles", "first_shingles")).cast(
        "long"
    )
    total_size = F.size("shingles").cast("long") + F.size("first_shingles")
    near_duplicates = shingled_pairs.filter(
        (100 + min_similarity_pct) * intersection_size
        >= min_similarity_pct * total_size
    ).select(*_PAIR_KEYS)
    return get_items_within_limit(candidates.join(near_duplicates, _PAIR_KEYS))
