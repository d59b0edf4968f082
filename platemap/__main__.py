"""Entry point for ``python -m platemap`` and ``spark-submit``."""

from platemap.cli import main

if __name__ == "__main__":
    main()
