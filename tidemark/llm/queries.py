"""Report queries that each run one corpus operator over a whole table in a data folder.

They return counts and digests instead of texts, so that results are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from tidemark.functions.columns import with_columns_evaluated_once
from tidemark.llm import bpe
from tidemark.llm.corpus import read_documents, valid_text_or_empty, words_of
from tidemark.llm.fingerprints import fingerprint_to_hex
from tidemark.llm.identifiers import IDENTIFIER_KINDS
from tidemark.llm.language_id import identify_languages, fit_language_references
from tidemark.llm.language_model import fold, score_documents
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.mixing import assign_cyclic_weights, plan_mix
from tidemark.llm.near_dedup import near_duplicate_groups
from tidemark.llm.personal_data import find_personal_data
from tidemark.llm.quality import assess_quality
from tidemark.llm.source_divergence import audit_sources
from tidemark.llm.stages import stored
from tidemark.llm.substring_dedup import remove_repeated_passages
from tidemark.llm.token_store import TokenStore
from tidemark.llm.tokenizer import tokenizer_path
from tidemark.llm.whitening import (
    fit_whitening,
    identity_error,
    quantize_vectors,
    read_embeddings,
)
from tidemark.session import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
FOLDS = 10
LANGUAGE_FOLDS = 5
GRID_STEPS, GRID_OFFSET = 64, 1_000_000


def _format_structs(items: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields with colons and items with commas."""
    formatted = transform(
        items, lambda item: concat_ws(":", *(item[name] for name in fields))
    )
    return array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's identifier counts by kind, their span digest, and all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(
            _format_structs(filter_spans(*IDENTIFIER_KINDS), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_structs(col("spans"), "kind", "start", "end").alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(
        read_documents(spark, folder), tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a data mix the size of the corpus."""
    docs = read_documents(spark, folder)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that duplicate earlier documents, and hash the remaining ones."""
    cleaned = remove_repeated_passages(read_documents(spark, folder))
    return with_columns_evaluated_once(
        cleaned, {"kept": words_of(valid_text_or_empty())}
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on nine folds and tuned on one of them."""
    return score_documents(
        read_documents(spark, folder), fold(FOLDS) != 0, fold(FOLDS) == 1
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary licence, if any, and the spans of all its licence matches."""
    primary_match = get("matches", 0)
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        primary_match["license"].alias("license"),
        primary_match["dice"].alias("dice"),
        size("matches").cast("long").alias("n_matches"),
        _format_structs(col("matches"), "license", "start", "end").alias("spans"),
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write a token store, and read back each document's offset, length and checksum.

    ``n_end_ids`` exceeds 1 if a text contains the literal end token, and so appears to end early.
    """
    store = TokenStore(spark, new_scratch_path(spark))
    store.write(read_documents(spark, folder), tokenizer_path(TOKENIZER), END_ID)
    checksum = crc32("token_bytes").alias("ids_crc32")
    n_end_ids = col("n_counted").alias("n_end_ids")
    return store.documents(END_ID).select(
        "doc_id", "start", "n_tokens", checksum, n_end_ids
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the lowest ``doc_id`` in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals, boilerplate counts and ``kept`` flag."""
    return assess_quality(read_documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid vector's whitened value per component, with whitening diagnostics.

    ``deviation`` is the quantized vector's squared distance from the mean, times ``n`` squared.
    It is exact, or null if it overflows a long.
    """
    points = quantize_vectors(
        read_embeddings(spark, folder), steps=GRID_STEPS, offset=GRID_OFFSET
    )
    model = fit_whitening(points)
    count = lit(model.count).cast("long")
    zero = lit(0).cast("long")
    sums = array(*(lit(str(value)).try_cast("long") for value in model.sums))
    scaled_diffs = zip_with(
        "point",
        sums,
        lambda coord, coord_sum: try_subtract(try_multiply(count, coord), coord_sum),
    )
    deviation = aggregate(
        scaled_diffs, zero, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    vectors = stored(
        model.apply(points).select("vec_id", deviation.alias("deviation"), "whitened")
    )
    return vectors.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained).cast("array<double>")[col("pos")].alias("explained"),
        lit(identity_error(vectors, len(model.variances))).alias("identity_error"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language after training on four folds; the fifth is ``held_out``."""
    docs = read_documents(spark, folder)
    held_out = fold(LANGUAGE_FOLDS) == 0
    predictions = identify_languages(
        docs, fit_language_references(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its ten distinctive terms."""
    return audit_sources(read_documents(spark, folder))
