"""CLI with one command per corpus operator. Each reads and writes Parquet; the output directory must not exist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.commands import build_command_parser, run_command
from patronage.frames import create_small_dataframe
from patronage.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from patronage.llm.chat import format_conversations, text_to_parts
from patronage.llm.minhash import MinHash
from patronage.llm.mixing import MixConfig, mix_documents
from patronage.llm.near_duplicates import drop_near_duplicates
from patronage.llm.personal_data import find_personal_data
from patronage.llm.quality import QualityRules, clean_documents
from patronage.llm.search import find_top_k_matches
from patronage.llm.secret_scan import find_secrets
from patronage.llm.sharding import write_shards
from patronage.llm.site_templates import extract_main_text
from patronage.llm.spans import redact_documents


def extract_text(spark: SparkSession, pages: str, output: str) -> None:
    """Replace each page's HTML with its main text."""
    extract_main_text(spark.read.parquet(pages)).drop("html").write.parquet(output)


def format_chats(spark: SparkSession, turns: str, output: str) -> None:
    """Format conversations, with their loss spans and attachments."""
    turns_df = spark.read.parquet(turns)
    parts = F.col("parts") if "parts" in turns_df.columns else text_to_parts("text")
    format_conversations(turns_df, parts).write.parquet(output)


def clean(
    spark: SparkSession,
    documents: str,
    output: str,
    fewest_words: int = QualityRules.fewest_words,
) -> None:
    """Strip each source's boilerplate lines, and drop short, repetitive and boilerplate-heavy documents."""
    clean_documents(
        spark.read.parquet(documents), QualityRules(fewest_words)
    ).write.parquet(output)


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = MinHash.shingle_words,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    drop_near_duplicates(
        spark.read.parquet(documents), MinHash(shingle_words)
    ).write.parquet(output)


def redact_secrets(spark: SparkSession, documents: str, output: str) -> None:
    """Replace credentials with placeholders naming their type."""
    redact_documents(spark.read.parquet(documents), find_secrets).write.parquet(output)


def redact_personal_data(spark: SparkSession, documents: str, output: str) -> None:
    """Replace PII with placeholders naming its type."""
    redact_documents(spark.read.parquet(documents), find_personal_data).write.parquet(
        output
    )


def mix(
    spark: SparkSession,
    documents: str,
    weights: Sequence[str],
    output: str,
    scale: float = MixConfig.scale,
    most_epochs: int = MixConfig.most_epochs,
    seed: int = MixConfig.seed,
) -> None:
    """Sample sources by weight, writing one row per sampled document and epoch."""
    config = MixConfig(scale, most_epochs, seed)
    mix_documents(
        spark.read.parquet(documents), _build_weights_df(spark, weights), config
    ).write.parquet(output)


def shard(spark: SparkSession, documents: str, shards: int, output: str) -> None:
    """Write shards balanced by byte size, keeping identical texts in the same shard."""
    write_shards(spark.read.parquet(documents), shards, output)


def encode(
    spark: SparkSession, documents: str, output: str, vocabulary: str | None = None
) -> None:
    """Replace each text with its packed token IDs."""
    encode_texts(spark.read.parquet(documents), load_vocabulary(vocabulary)).drop(
        "text"
    ).write.parquet(output)


def decode(
    spark: SparkSession, tokens: str, output: str, vocabulary: str | None = None
) -> None:
    """Replace packed token IDs with the decoded text."""
    decoded_df = decode_tokens(spark.read.parquet(tokens), load_vocabulary(vocabulary))
    decoded_df.drop("token_ids", "text").withColumnRenamed(
        "decoded", "text"
    ).write.parquet(output)


def search(
    spark: SparkSession, queries: str, candidates: str, output: str, matches: int = 20
) -> None:
    """Find the top-k candidates for each query vector by inner product."""
    find_top_k_matches(
        spark.read.parquet(queries), spark.read.parquet(candidates), matches
    ).write.parquet(output)


_COMMANDS = (
    extract_text,
    format_chats,
    clean,
    deduplicate,
    redact_secrets,
    redact_personal_data,
    mix,
    shard,
    encode,
    decode,
    search,
)
_OPTIONS = {
    "pages": {"help": "table with url and html"},
    "turns": {"help": "table with conv_id, turn, role, and either parts or text"},
    "documents": {"help": "table with doc_id, text and source"},
    "tokens": {"help": "table with token_ids"},
    "queries": {"help": "table with vec_id and embedding"},
    "candidates": {"help": "table with vec_id and embedding"},
    "output": {"help": "new folder for the result"},
    "fewest_words": {"type": int, "help": "words that a document needs (%(default)s)"},
    "shingle_words": {
        "type": int,
        "help": "length of the runs of words that are compared (%(default)s)",
    },
    "weights": {
        "nargs": "+",
        "metavar": "SOURCE=WEIGHT",
        "help": "sources that aren't named are left out",
    },
    "scale": {
        "type": float,
        "help": "size of the mix as a multiple of the corpus (%(default)s)",
    },
    "most_epochs": {
        "type": int,
        "help": "how often a source may be read (%(default)s)",
    },
    "seed": {"type": int, "help": "decides the order within each source (%(default)s)"},
    "shards": {"type": int, "help": "number of shards"},
    "vocabulary": {"help": "byte-level BPE file (byte_bpe_50k.json in $TOKENIZER_DIR)"},
    "matches": {"type": int, "help": "matches per query (%(default)s)"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    description = "Prepare text corpora for training language models."
    return run_command(
        build_command_parser("patronage.llm", description, _COMMANDS, _OPTIONS), argv
    )


def _build_weights_df(spark: SparkSession, weights: Sequence[str]) -> DataFrame:
    if not all("=" in entry for entry in weights):
        raise ValueError("Write each weight as SOURCE=WEIGHT.")
    pairs = (entry.rsplit("=", 1) for entry in weights)
    return create_small_dataframe(
        spark,
        [(source, float(weight)) for source, weight in pairs],
        "source string, weight double",
    )
