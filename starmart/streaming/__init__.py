"""Structured Streaming jobs that keep warehouse tables up to date.

Each takes streaming DataFrames and returns a ``DataStreamWriter``; the caller sets the trigger
and starts the query. None uses a watermark, because the warehouse must not drop late-arriving rows.
"""
