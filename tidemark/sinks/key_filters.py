"""Per-file Bloom filters on a table's keys, which let small batches skip most files.

The filters are stored as a table with one row per 1,024-bit block. A key's hash selects one block
of a file's filter and one bit in each of the block's 16 words. Filters are thus built with an
aggregation and probed with a join, and are never collected to the driver. They take 4 to 8 bytes
per key and have a false positive rate of about two in a million. Each row also stores its file's
min/max key, so when keys increase over time, the filters of old files are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote_plus, unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    log2,
    pmod,
    substring_index,
    xxhash64,
)

from tidemark.files import Folder, decode_file_uri
from tidemark.functions.columns import all_of
from tidemark.operators.keyed import check_keys
from tidemark.session import reliable_checkpoint
from tidemark.sinks.layout import by_value
from tidemark.sinks.table import Table

_WORDS = tuple(f"word_{i}" for i in range(16))
_MAX_KEYS_PER_BLOCK = 32
# Probing up to this many (key, file) pairs is cheap, even for a small table.
_FEW_TESTS = 10_000_000
_MAX_BROADCAST_ROWS = 250_000


def _bit(word_index: int) -> Column:
    """Return a key's bit mask for one word of its block, from six bits of one of its two hashes."""
    bit_position = (
        f"int(shiftright(_hash_{word_index // 8}, {word_index % 8 * 6}) & 63)"
    )
    return expr(f"shiftleft(1L, {bit_position})")


def _block() -> Column:
    return pmod(xxhash64("_hash_1"), "blocks").alias("block")


def _broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    return broadcast(rows) if count <= _MAX_BROADCAST_ROWS else rows


def list_filter_tables(table: Table) -> list[Table]:
    """Return the Bloom filter tables of ``table``, one per set of key columns."""
    names = Folder(table.spark, table.path).find("key_filters/*")
    return [Table(table.spark, f"{table.path}/{name}") for name in names]


class KeyFilters:
    """A Bloom filter index on a table's ``keys``.

    Data files are immutable, so a filter is built once and cannot go stale. Writers do not need to
    maintain the index: each lookup first syncs it with the table's folders.
    """

    def __init__(self, table: Table, keys: Sequence[str]):
        check_keys(keys, table.read_at([]))
        self._table, self._keys = table, list(keys)
        path = f"{table.path}/key_filters/by-{quote_plus(' '.join(keys))}"
        self._filters = Table(
            table.spark, path, split=[by_value("folder")], order=["file"]
        )

    def catch_up(self) -> None:
        """Build filters for unindexed folders and drop the filters of replaced folders."""
        current = set(self._table.added())
        indexed = {unquote_plus(value): (value,) for (value,) in self._filters.parts()}
        obsolete = [
            partition for folder, partition in indexed.items() if folder not in current
        ]
        if unindexed := sorted(current - set(indexed)):
            self._filters.replace(obsolete, self._built_from(unindexed))
        else:
            self._filters.drop(obsolete)

    def possible_matches(self, rows: DataFrame) -> DataFrame:
        """Return candidate keys from the table, including every key that also occurs in ``rows``.

        Each key is probed against each file's filter. If the batch is so large that the probes
        would outnumber the table's rows, all stored keys are returned instead.
        """
        existing_df = self._table.read()
        range_key = self._typed_keys()[-1]
        count, low, high = rows.agg(
            F.count("*"), F.min(range_key), F.max(range_key)
        ).first()
        probe_count = count * len(existing_df.inputFiles())
        if probe_count > _FEW_TESTS and probe_count > existing_df.count():
            return existing_df.select(*self._keys)
        candidate_files = self._admitting(rows, count, low, high) if probe_count else []
        return self._table.read_at(candidate_files).select(*self._keys)

    def _typed_keys(self) -> list[Column]:
        schema = self._table.read_at([]).schema
        return [col(key).try_cast(schema[key].dataType) for key in self._keys]

    def _hashes(self, rows: DataFrame, *extra_cols: Column) -> DataFrame:
        key_hash = xxhash64(*self._typed_keys())
        return rows.select(
            key_hash.alias("_hash_0"), xxhash64(key_hash).alias("_hash_1"), *extra_cols
        )

    def _built_from(self, folders: Sequence[str]) -> DataFrame:
        df = self._table.read_at(folders)
        depth = folders[0].count("/") + 1
        file_uri = col("_metadata.file_path")
        range_key = self._keys[-1]
        # Round up to a power of two to limit the distinct filter sizes each key is probed against.
        block_count = F.pow(
            2, ceil(log2(ceil(F.count("*") / _MAX_KEYS_PER_BLOCK)))
        ).cast("bigint")
        file_stats_df = df.groupBy(file_uri.alias("address")).agg(
            block_count.alias("blocks"),
            F.min(range_key).alias("low"),
            F.max(range_key).alias("high"),
        )
        file_stats_df = reliable_checkpoint(
            file_stats_df.withColumn("file_id", xxhash64("address"))
        )
        file_stats_df = _broadcast_if_small(file_stats_df, file_stats_df.count())
        # Tag keys with a numeric file ID instead of the path. Tasks then build whole blocks locally.
        blocks_df = (
            self._hashes(df, xxhash64(file_uri).alias("file_id"))
            .join(file_stats_df.select("file_id", "blocks"), "file_id")
            .groupBy("file_id", "blocks", _block())
            .agg(*(bit_or(_bit(i)).alias(word) for i, word in enumerate(_WORDS)))
        )
        path = decode_file_uri(substring_index("address", "/", -depth - 1))
        files_df = file_stats_df.withColumns(
            {"file": path, "folder": substring_index(path, "/", depth)}
        )
        return blocks_df.join(files_df.drop("address"), ["file_id", "blocks"]).drop(
            "file_id"
        )

    def _admitting(
        self, rows: DataFrame, count: int, low: object, high: object
    ) -> list[str]:
        """Return the files that may contain a key of ``rows``, at most those a scan would list."""
        self.catch_up()
        filters_df = self._filters.read()
        if isinstance(low, int | str):
            filters_df = filters_df.filter((col("low") <= high) & (col("high") >= low))
        sizes = [size for (size,) in filters_df.select("blocks").distinct().collect()]
        exploded_sizes = explode(lit(sizes).cast("array<bigint>")).alias("blocks")
        probes_df = (
            self._hashes(rows)
            .distinct()
            .select("*", exploded_sizes)
            .select("*", _block())
        )
        joined_df = filters_df.join(
            _broadcast_if_small(probes_df, count * len(sizes)), ["blocks", "block"]
        )
        bit_checks = (
            col(word).bitwiseAND(_bit(i)) != 0 for i, word in enumerate(_WORDS)
        )
        candidates_df = joined_df.filter(all_of(bit_checks)).select("file").distinct()
        return sorted(file for (file,) in candidates_df.collect())
