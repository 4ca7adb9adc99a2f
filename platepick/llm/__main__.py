"""``python -m platepick.llm <job> <tables> [options]`` runs one of the jobs in ``queries``."""

import sys

from platepick.cli import main
from platepick.jobs import get_module_jobs
from platepick.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(queries)))
