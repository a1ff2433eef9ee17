"""CLI entry point for `python -m chartcue` and `spark-submit`."""

from chartcue.cli import main

if __name__ == "__main__":
    main()
