"""CLI entry point for `python -m flowtally.llm` and spark-submit."""

from flowtally.llm.cli import main

if __name__ == "__main__":
    main()
