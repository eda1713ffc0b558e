"""CLI entry point for the corpus jobs: ``python -m wellpanel.llm JOB --data-dir DIR [options]``."""

from collections.abc import Sequence

from wellpanel.cli import discover_jobs, run_command
from wellpanel.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job."""
    run_command(
        "wellpanel.llm",
        "Prepare text corpora for language-model training.",
        discover_jobs(jobs),
        argv,
    )


if __name__ == "__main__":
    main()
