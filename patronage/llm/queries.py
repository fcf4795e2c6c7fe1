"""Predefined reports on a corpus directory, each a function of ``(spark, data_dir)``.

Each report applies one operator to a full table and summarises the result as counts and digests, which
are small enough to store and compare across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import labelers, secret_scan
from patronage.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from patronage.llm.columns import digest, word_count
from patronage.llm.minhash import MinHash
from patronage.llm.mixing import plan_mix, assign_cyclic_weights
from patronage.llm.near_duplicates import group_near_duplicates
from patronage.llm.personal_data import find_personal_data
from patronage.llm.quality import QUALITY_METRICS, apply_quality_rules
from patronage.llm.search import quantize_vector, find_top_k_matches
from patronage.llm.sharding import assign_shards, stored_size
from patronage.llm.site_templates import extract_main_text
from patronage.llm.spans import build_span_report
from patronage.queries.retailer import table
from patronage.session import materialize, spread

SOURCE_WEIGHTS = (3, 1, 2)
NUM_SHARDS = 24
QUANTIZATION_STEPS = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix of 150% of the corpus size, capped at two epochs."""
    documents = table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    planned = plan_mix(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), F.col("size")
    )
    return planned.select("doc_id", "size", "source_size", "target", "taken", "source")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by bytes, keeping identical texts in one shard."""
    doc_sizes = table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        digest("text").alias("digest"),
    )
    sharded = assign_shards(
        materialize(doc_sizes), NUM_SHARDS, F.col("size"), F.col("digest")
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using two-word shingles."""
    return group_near_duplicates(_load_texts(spark, data_dir), MinHash(shingle_words=2))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    return build_span_report(
        find_personal_data(_load_texts(spark, data_dir)), labelers.BASE_KINDS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    return build_span_report(
        secret_scan.find_secrets(_load_texts(spark, data_dir)), secret_scan.BASE_KINDS
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and the decoded text."""
    vocabulary = load_vocabulary()
    decoded = decode_tokens(
        encode_texts(_load_texts(spark, data_dir), vocabulary), vocabulary
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", *digests)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product matches for every twentieth embedding, using exact integer arithmetic."""
    embedding = quantize_vector(F.col("embedding"), QUANTIZATION_STEPS).alias(
        "embedding"
    )
    vectors = table(spark, data_dir, "embeddings").select("vec_id", embedding)
    return find_top_k_matches(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, filter result and amount of per-source boilerplate removed."""
    evaluated = apply_quality_rules(table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words"
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "documents").select("doc_id", "text"))
