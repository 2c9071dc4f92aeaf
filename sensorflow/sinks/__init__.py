"""Sinks: CSV files, message topics, key-value hashes, search indexes and
relational tables.

Each sink separates the DataFrame encoding (what is written) from the
transport (how it reaches the store).  Transports are chosen by the caller:
a live client when its library and address are given, or a plain table
in a folder, which behaves the same way for replays and reads back.
"""
