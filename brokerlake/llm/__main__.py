"""Run a report over a corpus: ``python -m brokerlake.llm <job> <source> [options]``."""

from brokerlake.cli import main
from brokerlake.llm.queries import REPORTS

if __name__ == "__main__":
    main(jobs=REPORTS)
