"""PySpark jobs that keep a market-data and marketing warehouse up to date."""

from tidemark.session import build_session
from tidemark.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
