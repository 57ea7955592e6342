"""File-based, resumable and incremental batch jobs that persist their results."""
