"""Quality filtering: per-document text metrics and per-host boilerplate line removal.

Uses only built-in Spark SQL functions. Line hashes are shuffled, as are the word-bigram hashes of
near-duplicate candidates.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.columns import (
    WORD_PATTERN,
    bind,
    restore_columns,
    set_aside,
    text_or_empty,
    resolve_name_collisions,
    select_output_columns,
    word_count,
    words,
)
from patronage.llm.joins import with_host_hashes
from patronage.llm.recurrence import find_near_duplicate_items, find_recurring_hashes
from patronage.session import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Characters are listed explicitly because a class without ranges is matched with a single table lookup.
_NEEDS_NORMALISATION_PATTERN = r"[0123456789\t\x0B\f\r]"
# A broadcast list is copied into each of its host's rows, which is cheap up to 256 KB.
_LONGEST_BROADCAST = 2**15


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering documents and lines.

    A line is boilerplate if it appears in more than ``most_line_documents`` of a host's documents,
    regardless of host size. A document is rejected if boilerplate removal leaves fewer than
    ``fewest_words`` words or removes more than ``most_removed_percent`` of them.

    Near duplicates must not turn each other's content into boilerplate. Among the documents containing a
    line, the first by digest and those at least ``near_copy_percent`` similar to it, in length and word bigrams,
    therefore count as one. Near duplicates that make up more than ``most_line_share`` of their host are
    treated as templated pages and counted individually; a share of 0 always counts them individually.
    """

    fewest_words: int = 20
    window_words: int = 8
    most_repeated_percent: int = 30
    most_line_documents: int = 4
    most_line_share: float = 0.01
    most_removed_percent: int = 50
    near_copy_percent: int = 80

    def __post_init__(self):
        if self.most_line_share < 0 or self.window_words < 1:
            raise ValueError(
                "The share of a line can't be negative, and a window needs at least one word."
            )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add quality metrics for each ``text``, the text with boilerplate removed, and the filter result.

    * ``n_words`` and ``word_chars``: the number of words and of code points in them
    * ``n_symbols``: characters typical of markup and spam
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: words covered by n-grams that occur more than once in the text
    * ``base_failed``: the original text is too short or too repetitive
    * ``clean_text``, ``n_removed_lines`` and ``n_removed_words``
    * ``kept``: the text passes the base checks and retains enough words after boilerplate removal

    Line comparison ignores case, spacing and numeric values, and blank lines are preserved. Identical
    texts, including duplicate rows, count as one document; removing them is left to deduplication.
    Null text is treated as empty, so its metrics are 0 and it fails. Null hosts are grouped as one host.
    Ids may be null. Empty input returns no rows.
    """
    boilerplate_col, stats_col, metrics_col, cleaned_col = resolve_name_collisions(
        documents, "frequent", "worded", "measures", "cleaned"
    )
    text = text_or_empty("text")
    enriched = with_host_hashes(
        documents,
        boilerplate_col,
        find_boilerplate_lines(documents, rules, host_col),
        host=F.xxhash64(host_col),
        content=text,
        hashes=F.array_compact(_line_hashes(text)),
        spread_by="doc_id",
        longest_broadcast=_LONGEST_BROADCAST,
    )
    enriched = enriched.withColumn(
        stats_col, _compute_word_stats(text, rules.window_words)
    ).withColumns(
        {
            metrics_col: _compute_quality_metrics(
                text, F.col(stats_col), rules.window_words
            ),
            cleaned_col: bind(
                text, lambda full_text: _remove_lines(full_text, F.col(boilerplate_col))
            ),
        }
    )
    metrics = {name: F.col(metrics_col)[name].cast("long") for name in QUALITY_METRICS}
    n_words = metrics["n_words"]
    n_removed = F.col(cleaned_col)["words"]
    base_failed = (n_words < rules.fewest_words) | (
        100 * metrics["n_repeat_words"] > rules.most_repeated_percent * n_words
    )
    too_much_removed = (n_words - n_removed < rules.fewest_words) | (
        100 * n_removed > rules.most_removed_percent * n_words
    )
    return select_output_columns(
        enriched,
        documents,
        **metrics,
        base_failed=base_failed,
        clean_text=F.col(cleaned_col)["text"],
        n_removed_lines=F.col(cleaned_col)["lines"].cast("long"),
        n_removed_words=n_removed,
        kept=~base_failed & ~too_much_removed,
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their original columns and the cleaned text."""
    evaluated = apply_quality_rules(set_aside(documents), rules)
    # Predicate pushdown would move a plain filter below the metrics and recompute them for each rule.
    passed = evaluated.select(
        "given",
        F.explode(F.when(F.col("kept"), F.array("clean_text"))).alias("clean_text"),
    )
    return restore_columns(passed, "clean_text")


def find_boilerplate_lines(
    documents: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    """Return the host hash, line hash and counts for each host's boilerplate lines."""
    text = text_or_empty("text")
    content_hash = (
        F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long").alias("content")
    )
    fingerprints = materialize(
        documents.select(
            F.xxhash64(host_col).alias("host"),
            content_hash,
            F.octet_length(text).cast("long").alias("length"),
            F.array_compact(_line_hashes(text)).alias("hashes"),
        )
    )
    recurring_lines = materialize(
        find_recurring_hashes(fingerprints, rules.most_line_documents + 1)
    )
    near_duplicate_lines = find_near_duplicate_items(
        recurring_lines.filter(F.col("share") <= rules.most_line_share).select(
            "host", "hash"
        ),
        fingerprints,
        documents.select("doc_id", content_hash, "text"),
        _window_hashes(words(text), 2),
        rules.most_line_documents,
        rules.near_copy_percent,
    )
    return recurring_lines.join(near_duplicate_lines, ["host", "hash"], "anti")


def _line_hashes(text: Column) -> Column:
    """Hash each normalised line, returning null for blank lines."""
    lines = F.transform(F.split(text, "\n"), _normalise_line)
    return F.transform(lines, lambda line: F.when(line != "", F.xxhash64(line)))


def _normalise_line(line: Column) -> Column:
    """Lowercase a line, collapse whitespace and replace each number with 0. Most lines skip the replacements."""
    replaced = F.regexp_replace(
        F.regexp_replace(line, r"\s\s+|[\t\x0B\f\r]", " "), r"\d+", "0"
    )
    return F.lower(
        F.trim(
            F.when(
                line.contains("  ") | line.rlike(_NEEDS_NORMALISATION_PATTERN), replaced
            ).otherwise(line)
        )
    )


def _remove_lines(text: Column, boilerplate_hashes: Column) -> Column:
    """Return a struct of the ``text`` without boilerplate and the counts of removed ``lines`` and ``words``."""

    def drop_flagged_lines(lines: Column) -> Column:
        removed_lines = F.filter(lines, lambda line: line["goes"])["text"]
        return F.struct(
            F.array_join(
                F.filter(lines, lambda line: ~line["goes"])["text"], "\n"
            ).alias("text"),
            F.size(removed_lines).alias("lines"),
            word_count(F.array_join(removed_lines, " ")).alias("words"),
        )

    def flag_line(line: Column, line_hash: Column) -> Column:
        is_boilerplate = line_hash.isNotNull() & _sorted_array_contains(
            line_hash, boilerplate_hashes
        )
        return F.struct(line.alias("text"), is_boilerplate.alias("goes"))

    return bind(
        F.zip_with(F.split(text, "\n"), _line_hashes(text), flag_line),
        drop_flagged_lines,
    )


def _sorted_array_contains(value: Column, sorted_values: Column) -> Column:
    """Check whether a sorted array contains the value, using binary search.

    Near duplicates of one long text make all its lines boilerplate, so a linear search would take
    quadratic time. The search builds the value's index one bit at a time.
    """

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_values, next_index) <= value, next_index).otherwise(
            index
        )

    bits = F.sequence(
        F.log2(F.size(sorted_values) + 1).cast("int"), F.lit(0), F.lit(-1)
    )
    return F.get(sorted_values, F.aggregate(bits, F.lit(0), advance)).eqNullSafe(value)


def _compute_word_stats(text: Column, ngram_size: int) -> Column:
    """Compute the metric inputs: word ``count``, character count (``chars``) and n-gram hashes (``windows``)."""
    return bind(
        words(text),
        lambda tokens: F.struct(
            F.size(tokens).alias("count"),
            F.char_length(F.array_join(tokens, "")).alias("chars"),
            _window_hashes(tokens, ngram_size).alias("windows"),
        ),
    )


def _compute_quality_metrics(
    text: Column, word_stats: Column, ngram_size: int
) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return F.struct(
        word_stats["count"].alias("n_words"),
        word_stats["chars"].alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
        bind(non_blank_lines, _count_duplicates).alias("n_dup_lines"),
        _count_repeated_words(word_stats["windows"], ngram_size).alias(
            "n_repeat_words"
        ),
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(ngram_hashes: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes equal n-grams adjacent, so long texts take O(n log n) time.
    """

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                *(F.get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(ngram_size)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        ngram_hashes,
        lambda ngram, start: F.struct(ngram.alias("hash"), start.alias("start")),
    )
    return F.when(
        _count_duplicates(ngram_hashes) > 0,
        bind(bind(F.sort_array(indexed), find_repeated_starts), count_covered_words),
    ).otherwise(0)


def _window_hashes(tokens: Column, ngram_size: int) -> Column:
    """Compute a 64-bit hash of the n-gram starting at each word by repeatedly doubling the window width.

    Windows truncated by the end of the text all differ in length, so they are never duplicates.
    """

    def extend_windows(windows: Column, step: int) -> Column:
        return F.transform(
            windows,
            lambda window, start: F.xxhash64(window, F.get(windows, start + step)),
        )

    hashes, width = tokens, 1
    while step := min(width, ngram_size - width):
        hashes = bind(hashes, partial(extend_windows, step=step))
        width = width + step
    return hashes
