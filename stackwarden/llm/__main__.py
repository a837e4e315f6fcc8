"""Command-line entry point for the corpus jobs: `python -m stackwarden.llm`."""

from collections.abc import Sequence

from stackwarden import cli
from stackwarden.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either save its result as Parquet or print a preview."""
    cli.main(argv, JOBS)


if __name__ == "__main__":
    main()
