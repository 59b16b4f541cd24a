"""The library's command line, for the training-data jobs: ``python -m callgauge.llm list``."""

from callgauge.cli import main
from callgauge.llm import jobs
from callgauge.plans import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
