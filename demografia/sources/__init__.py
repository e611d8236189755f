"""Readers for the register's tables, each with a declared schema."""

from demografia.sources.tables import (
    EPISODE_EXPORT_SCHEMA,
    EPISODE_UPDATE_SCHEMA,
    PERSON_FORM_SCHEMA,
    read_episode_export,
    read_episode_updates,
    read_person_forms,
    table_path,
)

__all__ = [
    "EPISODE_EXPORT_SCHEMA",
    "EPISODE_UPDATE_SCHEMA",
    "PERSON_FORM_SCHEMA",
    "read_episode_export",
    "read_episode_updates",
    "read_person_forms",
    "table_path",
]
