"""Entry point for ``python -m rxtract`` and for ``spark-submit``."""

from rxtract.cli import main

if __name__ == "__main__":
    main()
