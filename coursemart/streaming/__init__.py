"""Structured Streaming jobs that incrementally update stored tables.

Each job has two entry points. `start_*` takes streaming DataFrames from any source and returns
the running query. `stream_*` replays warehouse tables through it in several micro-batches and
returns the final state, which is useful for backfills and trial runs.

No job uses a watermark, because uploads can arrive years late and must not be dropped.
"""
