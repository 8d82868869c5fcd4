"""Readers for raw landing tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.files import Folder, literal_path

_OHLCV_SCHEMA = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"
_RESPONSE_SCHEMA = """
    response_id BIGINT, feed STRING, run_date DATE, back_days INT, symbol STRING, resolution STRING,
    fetched_at TIMESTAMP_NTZ, body STRING, error STRING
"""

# Approximate input bytes per micro-batch when a stream processes a backlog.
BATCH_BYTES = 1 << 30

SCHEMAS = {
    # One row per symbol that jobs are configured with.
    "listings": "symbol STRING, exchange STRING, market_type STRING",
    # One row per attempt to fetch a symbol's prices or events; IDs increase in ingestion order.
    "market_responses": _RESPONSE_SCHEMA,
    # Same as above, for runs that fetch five-minute or half-hour bars.
    "coarse_responses": _RESPONSE_SCHEMA,
    # Manifest entries of staged runs, each with the contents of its CSV file.
    "staged_files": """
        entry_id BIGINT, dataset STRING, run_folder STRING, back_days INT, symbol STRING,
        status STRING, file_path STRING, record_count BIGINT, error STRING, content STRING
    """,
    # These four tables are append-only: a correction is a later row with the same key.
    "minute_bars": f"""
        insert_seq BIGINT, symbol STRING, bar_time TIMESTAMP_NTZ, {_OHLCV_SCHEMA}, row_version BIGINT
    """,
    "daily_bars": f"insert_seq BIGINT, symbol STRING, bar_date DATE, {_OHLCV_SCHEMA}",
    "corporate_actions": """
        insert_seq BIGINT, symbol STRING, ex_date DATE, cash_amount DOUBLE, bonus_rate DOUBLE,
        issue_price DOUBLE, issue_rate DOUBLE, ref_price DOUBLE, adjust_price DOUBLE,
        adjust_rate DOUBLE, is_active BOOLEAN
    """,
    "market_events": """
        insert_seq BIGINT, symbol STRING, event_epoch BIGINT, event_date DATE, event_text STRING
    """,
    # Trades. A tick may be redelivered; rows with the same ID are exact duplicates.
    "live_ticks": """
        tick_id BIGINT, symbol STRING, tick_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,
        price DOUBLE, volume DOUBLE
    """,
    # Ad network delivery records, with no primary key.
    "ad_rows": """
        id STRING, day STRING, campaign STRING, zone STRING, geo STRING, impressions BIGINT,
        clicks BIGINT, conversions BIGINT, money DECIMAL(18,4)
    """,
    # One row per attempt to fetch a page of a marketing feed; IDs increase in ingestion order.
    "report_pages": """
        page_id BIGINT, feed STRING, account_id BIGINT, run_date DATE, page_no INT, page_size INT,
        fetched_at TIMESTAMP_NTZ, body STRING, error STRING
    """,
    # Snapshots of affiliate orders as of each fetch.
    "payout_records": """
        record_id BIGINT, fetched_at TIMESTAMP_NTZ, adv_order_id STRING, order_time TIMESTAMP_NTZ,
        advertiser STRING, status STRING, sale_amount DOUBLE, payout_pending DOUBLE,
        payout_expect DOUBLE, payout_approved DOUBLE, payout_rejected DOUBLE, sub1 STRING
    """,
    # The order table that payout loads update. ``note`` is entered manually; no feed supplies it.
    "payout_ledger": """
        id BIGINT, order_time TIMESTAMP_NTZ, advertiser STRING, status STRING, sale_amount DOUBLE,
        payout DOUBLE, sub1 STRING, updated_date TIMESTAMP_NTZ, note STRING
    """,
}


def _table_path(landing_dir: str, table_name: str) -> str:
    return f"{literal_path(str(landing_dir).rstrip('/'))}/{table_name}"


def read_table(spark: SparkSession, landing_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{_table_path(landing_dir, table_name)}.parquet"
    )


def table_exists(spark: SparkSession, landing_dir: str, table_name: str) -> bool:
    """Return whether a raw table exists in the landing folder."""
    return bool(Folder(spark, str(landing_dir)).find(f"{table_name}.parquet"))


def stream_table(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a raw table's files, oldest first. Each micro-batch contains at least one file."""
    # The file source rejects a direct path to a single file, but accepts a glob that matches it.
    pattern = _table_path(landing_dir, table_name) + ".{parquet}"
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)


def filter_by_feed(df: DataFrame, feed_name: str) -> DataFrame:
    """Filter responses or pages to a single feed."""
    return df.filter(df["feed"] == feed_name)
