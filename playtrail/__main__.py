"""Entry point for ``python -m playtrail`` and for ``spark-submit``."""

from playtrail.cli import main

if __name__ == "__main__":
    main()
