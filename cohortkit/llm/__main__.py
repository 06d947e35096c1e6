"""Command-line entry point for the corpus jobs."""

from cohortkit.cli import main
from cohortkit.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
