"""CLI entry point for ``python -m dayfold`` and ``spark-submit``."""

from dayfold.cli import main

if __name__ == "__main__":
    main()
