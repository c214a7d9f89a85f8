"""CLI entry point for ``python -m vanelake`` and ``spark-submit``."""

from vanelake.cli import main

if __name__ == "__main__":
    main()
