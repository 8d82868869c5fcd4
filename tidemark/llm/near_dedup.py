"""Near-duplicate detection by SimHash and a Gray-order hierarchical index.

Documents are first deduplicated by fingerprint. The distinct fingerprints are assigned to groups
such that any two within the Hamming radius share at least one group. Each group is searched with a
:class:`GrayIndex`, and the resulting edges are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tidemark.llm.arrays import to_byte_buffer
from tidemark.llm.components import connected_components, find_local_roots
from tidemark.llm.corpus import hint_shuffle_hash, unique_column_name, select_texts
from tidemark.llm.fingerprints import BITS, build_table_layouts
from tidemark.llm.gray_index import GRAY_SHIFTS, GrayIndex
from tidemark.llm.stages import (
    bucket_count,
    group_by_bucket,
    join_lookup,
    map_chunks,
    stored,
    workspace,
)
from tidemark.llm.words import HASH_SEED, word_lists
from tidemark.operators.ordered import ranked

_ENTRIES_PER_TASK = 250_000

# In the index over the parts of an oversized group, each node has 2 ** _FANOUT_BITS children.
_FANOUT_BITS = 3


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes."""
    words = word_lists(texts)
    data, word_starts = to_byte_buffer(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    text_bytes = data.tobytes()
    digest = xxhash.xxh64_digest
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, (first, end) in enumerate(pairwise(words.offsets.to_numpy().tolist())):
        if width := min(shingle_words, end - first):
            starts = word_starts[first : end + 1].tolist()
            hashes = [
                digest(text_bytes[a : b - 1], HASH_SEED)
                for a, b in zip(starts, starts[width:])
            ]
            bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
                -1, BITS
            )
            majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return np.packbits(majority_bits).view(">i8").astype(np.int64)


def shingle_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's ``doc_id`` and the SimHash ``fingerprint`` of its word shingles.

    Only ASCII letters are lower-cased. A text shorter than ``shingle_words`` is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        fingerprints = _compute_simhashes(pc.ascii_lower(chunk["text"]), shingle_words)
        return {"doc_id": chunk["doc_id"], "fingerprint": fingerprints}

    return map_chunks(
        select_texts(docs), fingerprint_chunk, "doc_id BIGINT, fingerprint BIGINT"
    )


def _gray_rank(fingerprint: Column) -> Column:
    """Return the Gray rank, with the sign bit flipped so it sorts correctly as a signed long."""
    for shift in GRAY_SHIFTS:
        fingerprint = fingerprint.bitwiseXOR(shiftrightunsigned(fingerprint, shift))
    return fingerprint.bitwiseXOR(lit(-(1 << BITS - 1)))


def _candidate_part_pairs(parts: DataFrame, radius: int) -> DataFrame:
    """Return the (``part``, ``other``) pairs of each ``group`` that may contain near duplicates.

    Parts are contiguous ranges in Gray order, so consecutive parts form the upper nodes of the
    index. Node pairs are expanded top-down from the root, and pruned once the bits that are
    constant within each node differ between the two in more than ``radius`` positions.
    """
    max_part = parts.agg(F.max("part")).first()[0]
    pairs = parts.filter("part = 0").select("group", "part", col("part").alias("other"))
    for shift in reversed(range(0, max_part.bit_length(), _FANOUT_BITS)):
        for side in ("part", "other"):
            nodes = parts.groupBy("group", shiftright("part", shift).alias(side)).agg(
                bit_and("ones").alias(f"{side}_ones"),
                bit_and("zeros").alias(f"{side}_zeros"),
            )
            first_child = shiftleft(side, _FANOUT_BITS)
            children = explode(
                sequence(first_child, first_child + (1 << _FANOUT_BITS) - 1)
            )
            pairs = pairs.withColumn(side, children).join(nodes, ["group", side])
        min_distance = expr(
            "bit_count(part_ones & other_zeros | part_zeros & other_ones)"
        )
        is_candidate = (col("part") <= col("other")) & (min_distance <= radius)
        pairs = pairs.filter(is_candidate).select("group", "part", "other")
    return pairs


def _split_oversized_groups(
    entries: DataFrame,
    radius: int,
    part_size: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split each group that is too large for one task into one group per candidate part pair."""
    sizes = entries.groupBy("group").count()
    oversized_groups = materialize(
        sizes.filter(col("count") > 2 * part_size).select("group")
    )
    if oversized_groups.isEmpty():
        return entries
    oversized_entries = join_lookup(entries, oversized_groups, ["group"], "left_semi")
    with_gray_rank = oversized_entries.withColumn(
        "gray", _gray_rank(col("fingerprint"))
    )
    part = floor((col("rank") - 1) / part_size).alias("part")
    members = materialize(
        ranked(with_gray_rank, ["group"], ["gray"], {}).select(*entries.columns, part)
    )

    parts = members.groupBy("group", "part").agg(
        bit_and("fingerprint").alias("ones"),
        bit_and(bitwise_not("fingerprint")).alias("zeros"),
    )
    subgroups = _candidate_part_pairs(materialize(parts), radius).select(
        "group",
        xxhash64("group", "part", "other").alias("meeting"),
        explode(array_distinct(array("part", "other"))).alias("part"),
    )
    subgroup_members = join_lookup(members, materialize(subgroups), ["group", "part"])
    regrouped = subgroup_members.select(
        "fingerprint", "node", col("meeting").alias("group")
    )
    return join_lookup(entries, oversized_groups, ["group"], "left_anti").unionByName(
        regrouped
    )


def _build_edges(
    nodes: DataFrame,
    radius: int,
    part_size: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build edges that give the same connected components as all pairs within ``radius``."""
    node_count = nodes.count()
    group_keys = []
    for table, (key, _) in enumerate(build_table_layouts(radius, node_count)):
        mask = np.uint64(sum(1 << bit for block in key for bit in block)).view(np.int64)
        group_keys.append(
            xxhash64(lit(table), col("fingerprint").bitwiseAND(int(mask)))
        )
    entries = nodes.select(
        "fingerprint", "node", explode(array(*group_keys)).alias("group")
    )

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        index = GrayIndex(bucket["fingerprint"].to_numpy(), bucket["group"].to_numpy())
        ids, local_ids = np.unique(bucket["node"].to_numpy(), return_inverse=True)
        pairs = (
            (local_ids[left], local_ids[right])
            for left, right in index.near_pairs(radius)
        )
        roots = ids[find_local_roots(len(ids), pairs)]
        return pa.table({"left": ids[ids != roots], "right": roots[ids != roots]})

    entries = _split_oversized_groups(entries, radius, part_size, materialize)
    num_buckets = bucket_count(nodes.sparkSession, entries.count(), _ENTRIES_PER_TASK)
    bucketed = entries.withColumn("bucket", pmod("group", lit(num_buckets)).cast("int"))
    return group_by_bucket(bucketed, num_buckets).applyInArrow(
        find_bucket_edges, "left BIGINT, right BIGINT"
    )


def fingerprint_components(
    fingerprints: DataFrame, radius: int = 4, part_size: int = 2048
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id`` and ``fingerprint``.

    Groups with more than ``2 * part_size`` fingerprints are split before they are searched.
    ``part_size`` bounds the work per task and does not affect the result.
    """
    with workspace(fingerprints.sparkSession) as materialize:
        fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        roots = connected_components(
            _build_edges(nodes, radius, part_size, materialize)
        )
        components = nodes.join(roots, "node", "left").select(
            "fingerprint", coalesce("root", "node").alias("component_id")
        )
        labelled = fingerprints.join(components, "fingerprint")
        return stored(labelled.select("doc_id", "fingerprint", "component_id"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``.

    Two documents are connected if their fingerprints differ in at most ``radius`` bits, and no such
    pair is missed. ``component_id`` is the smallest ``doc_id`` in the connected component.

    SimHash ties resolve to 0. Null, empty and blank texts have fingerprint 0 and are matched like
    any other. Duplicate rows each get the same result, rows with a null ``doc_id`` are dropped, and
    other columns are ignored. Texts are never truncated, and empty input gives an empty result.
    """
    return fingerprint_components(shingle_fingerprints(docs, shingle_words), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per group of :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept. Ties are broken by a hash of the row.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    row_number_col = unique_column_name(docs, "place")
    dedup_window = Window.partitionBy("doc_id").orderBy(
        xxhash64(struct("*").cast("string"))
    )
    return (
        docs.join(
            hint_shuffle_hash(canonical_ids),
            docs["doc_id"] == canonical_ids["doc_id"],
            "left_semi",
        )
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
