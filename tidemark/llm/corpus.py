"""Document schema, helpers and conventions shared by all corpus operators.

Operators accept any DataFrame with an integer ``doc_id`` and a ``text``. Unless stated otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Rows with a null ``doc_id`` cannot be referenced, so they are excluded from statistics and results.
- Every other row counts as a document, including duplicate rows.
- Text is never truncated, regardless of length.
- Extra columns do not affect an operator. Any that share a result column's name are overwritten.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tidemark.files import literal_path

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents.parquet`` of a folder."""
    path = f"{literal_path(str(folder).rstrip('/'))}/documents.parquet"
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(path)


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(isnotnull("doc_id"))


def valid_text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_hash() -> Column:
    """Hash the text to distinguish documents that share a ``doc_id``."""
    return xxhash64(valid_text_or_empty())


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select each document's non-null ``doc_id`` and ``text``, plus any ``extra_columns``."""
    return drop_null_doc_ids(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        valid_text_or_empty().alias("text"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def words_of(text: Column) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def hint_shuffle_hash(details_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow per-document table that will be joined to the texts.

    This avoids sorting the texts. It also stops Spark from broadcasting a table that grows with the
    corpus based on its compressed size, which can be a twentieth of its in-memory size.
    """
    return details_df.hint("shuffle_hash")


def join_document_details(
    docs: DataFrame,
    details_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    digest: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``details_df`` to ``docs`` and set the columns returned by ``build_columns``.

    ``details_df`` must be unique on the join key, ``doc_id`` and ``text_hash``. If ``digest`` is
    given, ``text_hash`` is matched against it instead of the default text hash. ``build_columns``
    receives the matching row as a struct. Unmatched documents get a null struct, or are dropped if
    ``how`` is ``inner``.
    """
    hash_col = unique_column_name(docs, "text_hash")
    details_col = unique_column_name(docs, "details")
    details = col(details_col)
    join_condition = (col("doc_id") == details["doc_id"]) & (
        col(hash_col) == details["text_hash"]
    )
    return (
        drop_null_doc_ids(docs)
        .withColumn(hash_col, text_hash() if digest is None else digest)
        .join(
            hint_shuffle_hash(details_df.select(struct("*").alias(details_col))),
            join_condition,
            how,
        )
        .withColumns(dict(build_columns(details)))
        .drop(hash_col, details_col)
    )


def refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after the text has changed, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
