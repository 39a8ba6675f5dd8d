"""Readers: broker records (table, landed files, Kafka), event archives and changelogs."""

from clickflow.sources.messages import (
    land_messages,
    message_stream_from_files,
    message_stream_from_kafka,
    read_messages,
)
from clickflow.sources.archive import read_archive
from clickflow.sources.tables import read_commits, read_table

__all__ = [
    "land_messages",
    "message_stream_from_files",
    "message_stream_from_kafka",
    "read_messages",
    "read_archive",
    "read_commits",
    "read_table",
]
