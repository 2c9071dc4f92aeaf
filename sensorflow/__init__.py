"""Keyed time-series analytics on Spark batch and streaming DataFrames.

Readings are ``(sensor_id, ts, temp)`` records with an explicit arrival order
(``seq``).  The package offers parsing and routing, rolling aggregates, time
and count windows, stateful alerts, retract changelogs, word counts, SQL with
user functions, and connectors for files, message topics, key-value stores,
search indexes and relational tables.
"""

__all__ = ["session"]
