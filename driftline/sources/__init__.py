"""Sources: message topics, text lines, contact lines and number sequences."""

from driftline.sources.messages import (
    MESSAGE_SCHEMA,
    ENVELOPE_SCHEMA,
    keyed_messages,
    read_message_stream,
    read_messages,
)
from driftline.sources.tables import read_table, table_path

__all__ = [
    "ENVELOPE_SCHEMA",
    "MESSAGE_SCHEMA",
    "keyed_messages",
    "read_message_stream",
    "read_messages",
    "read_table",
    "table_path",
]
