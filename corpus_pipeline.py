"""Turns a folder's raw documents into a cleaned, mixed and tokenised training corpus.

Each stage consumes the full output of the previous one. Stage outputs are written as Parquet to the
shared directory and read back, so losing an executor recomputes at most part of one stage.

Rows with a null ``doc_id`` are dropped, and null text is treated as empty. Every stage except the
last preserves its input columns, regardless of their names, and empty input yields empty output.
Texts are never truncated. Duplicate rows count once in corpus statistics and are removed by the
second stage. Ties, such as between exact copies, are broken by keeping the smallest ``doc_id``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tidemark.llm import bpe
from tidemark.llm.corpus import read_documents
from tidemark.llm.mixing import assign_cyclic_weights, mix_sources
from tidemark.llm.near_dedup import drop_near_duplicates
from tidemark.llm.personal_data import sanitise
from tidemark.llm.quality import filter_quality
from tidemark.llm.queries import SOURCE_WEIGHTS, TOKENIZER
from tidemark.llm.stages import stored, workspace
from tidemark.llm.tokenizer import tokenizer_path
from tidemark.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty, short, repetitive or mostly boilerplate documents; strip other boilerplate."""
    return filter_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them, without dropping rows."""
    return sanitise(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample each source to its target weight; upsampled rows keep their ``doc_id``."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ``token_ids``, token count and decoded text for each row."""
    decoded_df = bpe.round_trip(docs, tokenizer_path(TOKENIZER))
    return decoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("personal_data", sanitise_personal_data),
    ("source_mix", mix_to_target_weights),
    ("bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    The result is written to the new directory ``output`` if given, or else to the shared directory.
    """
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    run(build_session("tidemark corpus pipeline"), args.folder, args.output)


if __name__ == "__main__":
    main()
