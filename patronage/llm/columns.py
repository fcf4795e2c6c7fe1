"""Column expressions and naming conventions shared by the corpus operators.

An operator that adds columns preserves all other input columns, regardless of name. Output columns
overwrite input columns of the same name, and temporary columns are named to avoid collisions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Spark regular expressions, whitespace is exactly U+0009 to U+000D and the space character.
WORD_PATTERN = r"\S+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use in equality comparisons."""
    return F.unhex(F.sha2(text, 256))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def resolve_name_collisions(df: DataFrame, *names: str) -> list[str]:
    """Prefix the names with enough underscores (at least one) to avoid collisions with columns of ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    prefix = "_"
    while any(prefix + name in existing_cols for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def select_output_columns(
    transformed_df: DataFrame, input_df: DataFrame, **output_cols: Column
) -> DataFrame:
    """Select the input columns followed by ``output_cols`` from ``transformed_df``, dropping temporary columns."""
    passthrough_cols = [
        name for name in input_df.columns if name.lower() not in output_cols
    ]
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in passthrough_cols]
    return transformed_df.select(
        *quoted_cols, *(value.alias(name) for name, value in output_cols.items())
    )


def set_aside(documents_df: DataFrame) -> DataFrame:
    """Select the operator inputs, saving all columns but the text in ``given`` so outputs can't overwrite them."""
    original_row = F.struct(F.col("*")).withField("text", F.lit(""))
    return documents_df.select("doc_id", "source", "text", original_row.alias("given"))


def restore_columns(transformed_df: DataFrame, text_col: str) -> DataFrame:
    """Restore the columns saved by ``set_aside``, updating ``text`` and, if present, ``n_chars`` from ``text_col``."""
    row = F.col("given").withField("text", F.col(text_col))
    if "n_chars" in transformed_df.schema["given"].dataType.names:
        row = row.withField("n_chars", F.char_length(text_col).cast("long"))
    return transformed_df.select(row.alias("row")).select("row.*")
