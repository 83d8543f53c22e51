"""Entry point for ``python -m sluice`` and ``spark-submit``."""

from sluice.cli import main

if __name__ == "__main__":
    main()
