"""Entry point for ``python -m tapeworks`` and for ``spark-submit``."""

from tapeworks.cli import main

if __name__ == "__main__":
    main()
