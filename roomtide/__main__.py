"""Entry point for ``python -m roomtide`` and ``spark-submit``."""

from roomtide.cli import main

if __name__ == "__main__":
    main()
