"""DataFrame operators: routing, rolling aggregates, windows, alerts, changelogs, words."""
