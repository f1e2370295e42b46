"""Entry point for ``python -m airsift`` and ``spark-submit``."""

from airsift.cli import main

if __name__ == "__main__":
    main()
