"""Readers for files, topics and warehouse tables, and utilities for replaying archived rows."""
