"""Entry point for running the corpus jobs with ``python -m reelkin.llm``."""

from reelkin.cli import main
from reelkin.llm.jobs import COMMANDS

if __name__ == "__main__":
    main(jobs=COMMANDS, prog="reelkin.llm")
