"""CLI entry point for `python -m flowtally` and spark-submit."""

from flowtally.cli import main

if __name__ == "__main__":
    main()
