"""Reading raw extracts and published tables, publishing tables and appending audit rows."""

from safemart.sources.raw import MissingSourceError, open_sources, read_sources, source_path
from safemart.sources.published import (
    NotPublishedError,
    append_audit,
    read_audit_log,
    read_published,
    write_table,
)

__all__ = [
    "MissingSourceError",
    "open_sources",
    "read_sources",
    "source_path",
    "NotPublishedError",
    "append_audit",
    "read_audit_log",
    "read_published",
    "write_table",
]
