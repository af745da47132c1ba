"""Run a corpus job from the command line: ``python -m forecourt.llm run unrepeated_lines SOURCE``."""

from forecourt.cli import get_module_jobs, main
from forecourt.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
