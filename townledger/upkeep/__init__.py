"""Incremental updates to stored tables.

Every operation is idempotent and ends in a single commit, so both batch and streaming jobs can
use it without needing to clean up after an interruption.
"""

# The load job, both merge jobs and the month-end close use the same table names but maintain the
# tables differently. This key pins a store directory to the job that owns it.
LEDGER_JOB = "ledger job"
