"""CLI entry point for ``python -m evenlend`` and spark-submit."""

from evenlend.cli import main

if __name__ == "__main__":
    main()
