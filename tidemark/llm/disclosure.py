"""Finds the terms in a corpus that disclose its protected entities.

Following Sánchez and Batet (2016), a term *reveals* an entity if their pointwise mutual information
approaches the entity's total information content::

    log(p(entity | term) / p(entity)) >= max_disclosure * -log(p(entity))

Probabilities are fractions of the distinct texts, regardless of how far apart the term and entity
are within a text. The co-occurrence count is reduced by one, since every rare word co-occurs with
something by chance. A single co-occurrence is therefore never evidence, whatever the corpus size,
and 100 co-occurrences count as 99.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from tidemark.llm.stages import Materializer, join_lookup
from tidemark.operators.joins import join_summary

# Salt the term-entity join for texts with at least 2 ** _CROWDED entities to mitigate skew.
_CROWDED = 6
_SALTS = 64


class DisclosureThreshold(NamedTuple):
    """The limit on the disclosed fraction of an entity's information, for corpus size ``texts``."""

    max_disclosure: float
    texts: int

    def is_reached(self, joint_count: Column, entity_count: Column) -> Column:
        """Check whether a term in ``with_term`` texts reveals an entity, given these counts."""
        posterior = (joint_count - 1) / col("with_term")
        prior = entity_count / self.texts
        return (posterior > prior) & (
            posterior >= F.pow(prior, 1 - self.max_disclosure)
        )


def find_recurring_entities(mentions: DataFrame) -> DataFrame:
    """Return a row per ``entity`` and ``text_hash`` for entities that occur in multiple texts.

    ``mentions`` holds each text's distinct ``entities`` and ``terms``. The output column
    ``with_entity`` is the entity's document frequency. Entities that occur in exactly the same
    texts score the same against every term, so they are deduplicated to one representative.
    """
    occurrences = mentions.select(
        "text_hash", explode("entities").alias("entity")
    ).distinct()
    entity_stats = occurrences.groupBy("entity").agg(
        count("*").alias("with_entity"), bit_xor("text_hash").alias("texts")
    )
    by_text_set = entity_stats.filter("with_entity > 1").groupBy("with_entity", "texts")
    return join_summary(
        occurrences,
        by_text_set.agg(F.min("entity").alias("entity")).drop("texts"),
        ["entity"],
    )


def _candidate_term_occurrences(
    mentions: DataFrame,
    entities: DataFrame,
    frequencies: DataFrame,
    limit: DisclosureThreshold,
    materialize: Materializer,
) -> DataFrame:
    """Return the occurrences of terms that may reveal an entity, with an ``is_probed`` flag.

    Texts are bucketed by ``crowding``, the floor of log2 of their entity count. A term-entity pair
    only needs to be generated from its shared text in the lowest bucket. A text is therefore not
    probed if the term occurs in too few texts in the same or higher buckets, which prunes almost
    all entity-dense texts such as directories.
    """
    bucket = floor(log2(count("*"))).alias("crowding")
    distinct_texts = mentions.select("text_hash", "terms").dropDuplicates(["text_hash"])
    bucketed = materialize(
        distinct_texts.join(entities.groupBy("text_hash").agg(bucket), "text_hash")
    )
    occurrences = bucketed.select(
        "text_hash", "crowding", explode("terms").alias("term")
    )
    cumulative_window = Window.partitionBy("term").orderBy(desc("crowding"))
    bucket_stats = (
        occurrences.groupBy("term", "crowding")
        .count()
        .join(frequencies, "term")
        .withColumn("at_most", F.sum("count").over(cumulative_window))
        .withColumn("is_probed", limit.is_reached(col("at_most"), col("at_most")))
        .withColumn("is_hopeful", F.max("is_probed").over(Window.partitionBy("term")))
    )
    candidates = materialize(
        bucket_stats.filter("is_hopeful").drop("count", "is_hopeful")
    )
    return join_lookup(occurrences, candidates, ["term", "crowding"])


def _confirmed(
    pairs: DataFrame,
    sightings: DataFrame,
    entities: DataFrame,
    limit: DisclosureThreshold,
) -> DataFrame:
    """Return each ``term`` that reveals a paired entity, using exact co-occurrence counts."""
    entity_count = col("with_entity")
    candidates = pairs.filter(
        limit.is_reached(least("at_most", entity_count), entity_count)
    )
    occurrences = join_summary(
        sightings, candidates.select("term", "entity").distinct(), ["term"]
    )
    cooccurrences = occurrences.join(entities, ["entity", "text_hash"])
    counts = cooccurrences.groupBy("term", "with_term", "entity", "with_entity").count()
    return (
        counts.filter(limit.is_reached(col("count"), entity_count))
        .select("term")
        .distinct()
    )


def find_revealing_terms(
    mentions: DataFrame,
    entities: DataFrame,
    frequencies: DataFrame,
    limit: DisclosureThreshold,
    materialize: Materializer,
) -> DataFrame:
    """Return every ``term`` that reveals an entity from :func:`find_recurring_entities`.

    ``frequencies`` holds each term's document frequency in ``with_term``. Since one entity is
    enough, each term is first tested against only the rarest entity in each text, and against the
    remaining entities only if that finds no match.
    """
    occurrences = materialize(
        _candidate_term_occurrences(mentions, entities, frequencies, limit, materialize)
    )
    probes = occurrences.filter("is_probed")
    rarest = entities.groupBy("text_hash").agg(
        F.min(struct("with_entity", "entity")).alias("it")
    )
    rarest_pairs = probes.join(rarest.select("text_hash", "it.*"), "text_hash")
    confirmed_terms = materialize(
        _confirmed(rarest_pairs, occurrences, entities, limit)
    )

    num_salts = when(col("crowding") >= _CROWDED, _SALTS).otherwise(1)
    remaining_probes = probes.join(confirmed_terms, "term", "left_anti")
    salted_probes = remaining_probes.withColumn(
        "salt", pmod(xxhash64("term"), num_salts)
    )
    salted_entities = entities.join(
        salted_probes.select("text_hash", "salt").distinct(), "text_hash"
    )
    remaining_pairs = salted_probes.join(salted_entities, ["text_hash", "salt"])
    return confirmed_terms.union(
        materialize(_confirmed(remaining_pairs, occurrences, entities, limit))
    )
