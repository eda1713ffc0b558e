"""CLI entry point: ``python -m wellpanel JOB --data-dir DIR [options]``."""

from wellpanel.cli import main

if __name__ == "__main__":
    main()
