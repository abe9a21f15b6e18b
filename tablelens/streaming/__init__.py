"""Streaming versions of the jobs: incremental, restartable, exactly once."""
