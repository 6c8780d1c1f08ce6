"""Run a corpus job from the command line: ``python -m claimspark.llm run JOB DATA_DIR``."""

from claimspark.cli import get_module_jobs, main
from claimspark.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
