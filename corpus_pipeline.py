"""Five-stage pipeline that converts raw documents into training tokens.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input columns
and update ``n_chars`` when the text changes. Every stage accepts nulls, duplicate rows, extra
columns and empty input, and handles them as documented by its underlying operator.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.files import SharedPath
from patronage.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from patronage.llm.columns import restore_columns, set_aside
from patronage.llm.mixing import mix_documents, assign_cyclic_weights
from patronage.llm.near_duplicates import drop_near_duplicates
from patronage.llm.quality import clean_documents
from patronage.llm.queries import SOURCE_WEIGHTS
from patronage.llm.secret_scan import find_secrets
from patronage.llm.spans import redact_documents
from patronage.queries.retailer import table
from patronage.session import create_scratch_folder

_FINISHED = "_FINISHED"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, short, repetitive or boilerplate-heavy documents."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with its type label. No rows are dropped."""
    return redact_documents(docs, find_secrets)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to 150% of their word count. A document appears once per epoch that samples it."""
    return restore_columns(
        mix_documents(set_aside(docs), assign_cyclic_weights(docs, SOURCE_WEIGHTS)),
        "text",
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed ``token_ids``. ``round_trip`` flags whether they decode to the original text."""
    vocabulary = load_vocabulary()
    decoded_df = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    round_trip = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded_df.select(
        "doc_id", "source", "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is checkpointed to the shared scratch folder, so losing an executor recomputes
    at most part of one stage. The checkpoints are kept until the application exits.
    """
    return run_with_checkpoints(spark, sf_dir, create_scratch_folder(spark, "corpus"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but persist the checkpoints in ``folder``, which must be dedicated to this corpus.

    After an interruption, calling it again resumes from the first incomplete stage. Each stage attempt
    writes to its own subfolder, so nothing is deleted and partial output is never read.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = SharedPath(spark, f"{folder}/{name}")
        if not stage_path.folders_holding(_FINISHED):
            attempt_id = uuid.uuid4().hex
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}/{attempt_id}")
            stage_path.touch(f"{attempt_id}/{_FINISHED}")
        docs = spark.read.parquet(
            f"{folder}/{name}/{stage_path.folders_holding(_FINISHED)[0]}"
        )
    return docs
