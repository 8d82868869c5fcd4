"""Message formatting for event notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, replace, substring, when

from tidemark.functions.clock import clock_text
from tidemark.functions.columns import ColumnOrName, as_column

# Maximum number of characters of event text in a notification. The table stores the full text.
PREVIEW_LENGTH = 100
ELLIPSIS = "..."
MISSING_TEXT_PLACEHOLDER = "N/A"

# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def format_event_line(time: ColumnOrName, text: ColumnOrName) -> Column:
    """Format an event as ``HH:mm: text``, truncating long text for display."""
    text = as_column(text)
    truncated = concat(
        substring(text, 1, PREVIEW_LENGTH - len(ELLIPSIS)), lit(ELLIPSIS)
    )
    preview = (
        when(length(text) > PREVIEW_LENGTH, truncated)
        .when(text != "", text)
        .otherwise(MISSING_TEXT_PLACEHOLDER)
    )
    return concat(clock_text(time), lit(": "), preview)


def escape_html(text: ColumnOrName) -> Column:
    """Escape text for use between HTML tags."""
    escaped = as_column(text)
    for character, entity in _HTML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
