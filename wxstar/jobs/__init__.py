"""Runnable jobs: each takes a session and a landing folder holding
``locations``, ``payloads`` and ``daily_raw`` Parquet tables and returns a
DataFrame. Jobs that write keep their tables below the session's shared
checkpoint folder."""
