"""Streaming jobs that incrementally update a result table as new input files arrive.

Corrections can arrive years late, so no job uses a watermark or drops late rows. Aggregations keep
fixed-size state per result row in the session's configured state store. Redelivered records are
deduplicated against a persisted log of IDs rather than streaming state. Each job checkpoints to
its ``output_dir`` alongside its tables, and resumes when rerun with the same directory.

By default a job processes the available files and returns. If ``every`` sets a trigger interval,
such as '5 minutes', it polls for new files until stopped. Logs are compacted as the job runs, and
``keep_commits`` lets a run delete its own versions once they are that many commits old.
"""
