"""CLI entry point for `python -m shoplore` and spark-submit."""

from shoplore.cli import main

if __name__ == "__main__":
    main()
