"""CLI entry point for ``python -m policylake`` and ``spark-submit``."""

from policylake.cli import main

if __name__ == "__main__":
    main()
