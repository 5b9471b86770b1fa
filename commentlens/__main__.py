"""Entry point for ``python -m commentlens`` and ``spark-submit``."""

from commentlens.cli import main

if __name__ == "__main__":
    main()
