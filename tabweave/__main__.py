"""Entry point for ``python -m tabweave`` and ``spark-submit``."""

from tabweave.cli import main

if __name__ == "__main__":
    main()
