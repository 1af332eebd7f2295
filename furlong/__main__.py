"""Entry point for ``python -m furlong`` and for ``spark-submit``."""

from furlong.cli import main

if __name__ == "__main__":
    main()
