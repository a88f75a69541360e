"""Leaderboards, activity and word counts, training tables and a tabular classifier on Spark."""

__version__ = "0.1.0"
