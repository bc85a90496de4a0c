"""The corpus jobs' command line: ``python -m townledger.llm JOB INPUT_DIR [--output-dir DIR]``."""

import sys

from townledger import cli
from townledger.llm import jobs

COMMANDS = (
    jobs.exact_dedup,
    jobs.simhash_near_dedup,
    jobs.substring_dedup,
    jobs.benchmark_decontamination,
    jobs.quality_classifier,
    jobs.lm_scoring,
    jobs.secret_scanning,
    jobs.source_mixing,
    jobs.token_id_output,
    jobs.archive_revisits,
)

if __name__ == "__main__":
    sys.exit(cli.main(jobs={job.__name__: job for job in COMMANDS}))
