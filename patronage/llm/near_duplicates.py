"""Near-duplicate detection with b-bit MinHash, verified against the full shingle sets.

Identical texts collapse into one node. Nodes that match on an LSH band share a bucket, and each
bucket's candidate pairs are resolved without being materialized:

1. Each node's anchor (``home``) is the most central node in its buckets, usually the text it was copied
   from. Nodes with the same anchor are partitioned into bounded-size blocks, and each block is compared
   internally and with its anchor. This connects a near-duplicate group of any size in one pass.
2. If a bucket still spans several components, signatures from different components are compared in
   tiles. Similar signatures create a comparison group (``meeting``) for their two blocks, and each text
   involved is shuffled to that group once.

Tasks emit only edges that connect separate components. Every candidate pair is therefore either
compared or already connected, and bucket sizes are not capped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import make_batch_udf
from patronage.llm.columns import (
    digest,
    text_or_empty,
    resolve_name_collisions,
    select_output_columns,
)
from patronage.llm.components import find_connected_components
from patronage.llm.joins import salted_join
from patronage.llm.minhash import MinHash
from patronage.operators.skew import with_group_aggregate
from patronage.session import materialize, ship_to_executors

ship_to_executors(__name__)

_SKETCH_SCHEMA = "n_shingles long, signature binary, bands array<long>"
_BLOCK_MEMBERS = 512
_BLOCK_BYTES = 2**20


def group_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component of near duplicates, and the document
    with that id is kept. Only ``doc_id`` and the full ``text`` are read.

    Texts that are null or have no words match nothing, not even each other. Every row is a document,
    so duplicate rows get the same result, and sharing an id does not connect two rows. A null id
    labels a component only if it has no other id. Empty input returns no rows.
    """
    doc_digests, representatives = _find_representatives(documents, minhash)
    joined = salted_join(
        doc_digests, representatives, "digest", spread_by="doc_id", how="left"
    )
    component_id = F.coalesce("leader.doc_id", "doc_id")
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``group_near_duplicates``.

    Ties on a group's smallest id are broken by the smallest text digest.
    """
    doc_digests, representatives = _find_representatives(documents, minhash)
    (key_col,) = resolve_name_collisions(documents, "identity")
    blank_text_keys = doc_digests.filter(F.col("n_shingles") == 0).select(
        _document_key(F.col("digest")).alias(key_col)
    )
    kept_keys = representatives.filter(
        F.col("leader.digest") == F.col("digest")
    ).select(F.col("leader").alias(key_col))
    keyed = documents.withColumn(key_col, _document_key(digest(text_or_empty("text"))))
    return select_output_columns(
        keyed.join(kept_keys.union(blank_text_keys), key_col, "semi").dropDuplicates(
            [key_col]
        ),
        documents,
    )


def _document_key(text_digest: Column) -> Column:
    """Build a document key that only duplicate rows share. It sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_digest.alias("digest")
    )


def _find_representatives(
    documents: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return ``digest`` and ``n_shingles`` per row, and the representative's key (``leader``) per non-blank text."""
    text = text_or_empty("text")
    texts = documents.select(
        _document_key(digest(text)).alias("first"), text.cast("binary").alias("text")
    )
    sketch = make_batch_udf(documents.sparkSession, minhash.sketch, _SKETCH_SCHEMA)(
        "text"
    ).alias("sketch")
    sketched = texts.select("first", F.octet_length("text").alias("bytes"), sketch)
    doc_sketches = materialize(sketched.select("first", "bytes", "sketch.*"))
    nodes = materialize(
        doc_sketches.filter(F.col("n_shingles") > 0)
        .groupBy("first.digest")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("first", "bytes", "signature", "bands")
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
        .drop("digest")
    )
    members = _find_candidate_buckets(nodes)
    node_blocks = _assign_blocks(
        nodes.drop("bands").join(_assign_anchors(members), "node")
    )
    # Join on the document key rather than the digest to avoid skew from heavily duplicated texts.
    candidates = materialize(
        texts.join(node_blocks, "first").dropDuplicates(["first"]).drop("first")
    )

    anchor_edges = materialize(
        _find_duplicate_edges(_build_anchor_comparisons(candidates), minhash)
    )
    candidates_with_roots = _with_roots(
        candidates, anchor_edges.groupBy("node").agg(F.min("root").alias("root"))
    )
    cross_block_edges = _find_duplicate_edges(
        _build_block_comparisons(members, candidates_with_roots, minhash), minhash
    )
    components = _with_roots(
        nodes.select("node", "first"),
        find_connected_components(anchor_edges.union(cross_block_edges)),
    )
    representatives = with_group_aggregate(
        components, "root", "leader", F.min("first"), "node"
    )
    return doc_sketches.select(
        "first.doc_id", "first.digest", "n_shingles"
    ), representatives.select("first.digest", "leader")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Materialize one row per ``node`` and ``bucket``, with the bucket's ``size``, excluding singleton buckets."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    return materialize(
        with_group_aggregate(members, "bucket", "size", F.count("*"), "node").filter(
            "size > 1"
        )
    )


def _assign_anchors(members: DataFrame) -> DataFrame:
    """Assign each node an anchor (``home``): the node in its buckets with the most band collisions overall."""
    weights = members.groupBy("node").agg(F.sum(F.col("size") - 1).alias("weight"))
    max_weight_node = F.max(F.struct("weight", "node"))
    pivots = with_group_aggregate(
        members.join(weights, "node"), "bucket", "pivot", max_weight_node, "node"
    )
    return pivots.groupBy("node").agg(F.max("pivot")["node"].alias("home"))


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Add ``block`` by hash-partitioning each anchor's nodes into blocks bounded in node count and bytes."""
    fractional_blocks = F.sum(
        F.greatest(F.col("bytes") / _BLOCK_BYTES, F.lit(1 / _BLOCK_MEMBERS))
    )
    with_block_counts = with_group_aggregate(
        nodes, "home", "blocks", F.ceil(fractional_blocks), "node"
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("blocks")))
    return with_block_counts.withColumn("block", block).drop("blocks", "bytes")


def _build_anchor_comparisons(candidates: DataFrame) -> DataFrame:
    """Build one comparison group (``meeting``) per block, with the block's anchor ordered first."""
    block_anchors = candidates.select("block", F.col("home").alias("node")).distinct()
    anchors = salted_join(
        block_anchors,
        candidates.select("node", "signature", "text"),
        "node",
        spread_by="block",
    )
    non_anchors = candidates.filter(F.col("node") != F.col("home")).drop("home")
    combined = anchors.withColumn("place", F.lit(0)).unionByName(
        non_anchors.withColumn("place", F.lit(1))
    )
    return combined.withColumns(
        {"meeting": F.col("block"), "root": F.col("node"), "block": F.col("node")}
    )


def _build_block_comparisons(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build one comparison group (``meeting``) per block pair from similar, unconnected nodes that share a bucket."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matches = np.hstack(
                [
                    nodes
                    for tile in batch["members"]
                    for nodes in _iter_block_pair_nodes(tile.values, minhash)
                ]
            )
            by_block_pair = pa.table(
                list(matches), ["block", "partner", "node"]
            ).group_by(["block", "partner"])
            yield from by_block_pair.aggregate([("node", "distinct")]).to_batches()

    tiles = _build_bucket_tiles(
        members.join(candidates.select("node", "root", "block", "signature"), "node")
    )
    nodes_to_compare = (
        tiles.mapInArrow(
            compare_tiles, "block long, partner long, node_distinct array<long>"
        )
        .groupBy("block", "partner")
        .agg(
            F.explode(
                F.array_distinct(F.flatten(F.collect_list("node_distinct")))
            ).alias("node")
        )
        .drop("block")
    )
    block_pair = F.struct(F.least("block", "partner"), F.greatest("block", "partner"))
    return salted_join(
        materialize(nodes_to_compare), candidates, "node", spread_by="partner"
    ).withColumns({"meeting": block_pair, "place": F.lit(0)})


def _iter_block_pair_nodes(
    tile: pa.StructArray, minhash: MinHash
) -> Iterator[np.ndarray]:
    """Yield a three-row array for each side of a tile: blocks, their partner blocks, and the nodes to compare."""
    node, root, block, side = (
        tile.field(name).to_numpy() for name in ("node", "root", "block", "side")
    )
    signatures = minhash.unpack(tile.field("signature").to_pylist())
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    left_batches = np.array_split(
        left[:, None], 1 + len(left) * len(right) // _BLOCK_MEMBERS**2
    )
    is_similar = np.vstack(
        [
            minhash.look_alike(signatures[batch], signatures[right])
            for batch in left_batches
        ]
    )
    needs_comparison = (
        is_similar
        & (root[left, None] != root[right])
        & (block[left, None] != block[right])
    )
    for this_side, other_side, pair_mask in (
        (left, right, needs_comparison),
        (right, left, needs_comparison.T),
    ):
        partner_blocks, block_starts = np.unique(block[other_side], return_index=True)
        node_idx, partner_idx = np.nonzero(
            np.logical_or.reduceat(pair_mask, block_starts, axis=1)
        )
        yield np.array(
            [
                block[this_side[node_idx]],
                partner_blocks[partner_idx],
                node[this_side[node_idx]],
            ]
        )


def _build_bucket_tiles(members: DataFrame) -> DataFrame:
    """Collect ``members``, sorted by block, for each pair of bucket chunks that may contain unconnected nodes.

    A chunk (``lot``) consists of whole blocks. A bucket's largest component (``core``) has its own chunks, which
    are never paired with each other. A member's ``side`` is -1 or 1 by chunk, or 0 if a chunk is paired with itself.
    """
    buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("core"),
            F.ceil(F.max("count") / _BLOCK_MEMBERS).alias("core_lots"),
            F.ceil((F.sum("count") - F.max("count")) / _BLOCK_MEMBERS).alias(
                "outer_lots"
            ),
        )
        .filter(F.col("outer_lots") > 0)
    )
    in_core = F.col("root") == F.col("core")
    n_outer_chunks = F.col("outer_lots")
    n_core_chunks = F.col("core_lots")
    chunk = F.when(in_core, n_outer_chunks + F.pmod("block", n_core_chunks)).otherwise(
        F.pmod("block", n_outer_chunks)
    )
    partner_chunks = F.sequence(
        F.lit(0),
        F.when(in_core, n_outer_chunks).otherwise(n_outer_chunks + n_core_chunks) - 1,
    )
    replicated = salted_join(members, buckets, "bucket", spread_by="node").select(
        "*", chunk.alias("lot"), F.explode(partner_chunks).alias("partner")
    )
    side = F.signum(F.col("lot") - F.col("partner")).alias("side")
    tile_members = F.sort_array(
        F.collect_list(F.struct("block", "node", "root", side, "signature"))
    ).alias("members")
    tiles = replicated.groupBy(
        "bucket", F.least("lot", "partner"), F.greatest("lot", "partner")
    )
    return tiles.agg(tile_members).select("members")


def _find_duplicate_edges(comparisons: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``node``-to-``root`` edges that merge components of verified near duplicates in each comparison group."""

    def find_spanning_edges(members: list[dict]) -> list[tuple[int, int]]:
        columns = (
            [member[name] for member in members]
            for name in ("root", "block", "signature", "text")
        )
        return minhash.spanning_links(*columns)

    member = F.struct("place", "node", "root", "block", "signature", "text")
    groups = comparisons.groupBy("meeting").agg(
        F.sort_array(F.collect_list(member)).alias("present")
    )
    edges_udf = make_batch_udf(
        comparisons.sparkSession,
        find_spanning_edges,
        "array<struct<node: long, root: long>>",
    )
    return groups.select(F.inline(edges_udf("present")))
