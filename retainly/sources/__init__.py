"""Declared schemas and readers for the raw tables."""

from retainly.sources.tables import (
    EVENT_SCHEMA,
    PROFILE_SCHEMA,
    REQUEST_SCHEMA,
    SUBSCRIBER_SCHEMA,
    read_events,
    read_profiles,
    read_requests,
    read_subscribers,
    table_path,
)

__all__ = [
    "EVENT_SCHEMA", "PROFILE_SCHEMA", "REQUEST_SCHEMA", "SUBSCRIBER_SCHEMA", "read_events",
    "read_profiles", "read_requests", "read_subscribers", "table_path",
]
