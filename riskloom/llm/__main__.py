"""The corpus jobs as commands: ``python -m riskloom.llm COMMAND DATA_DIR [options]``."""

from riskloom.cli import main
from riskloom.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
