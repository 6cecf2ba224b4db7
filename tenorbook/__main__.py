"""CLI entry point for `python -m tenorbook` and `spark-submit`."""

from tenorbook.cli import main

if __name__ == "__main__":
    main()
