"""Entry point for ``python -m raillake`` and ``spark-submit``."""

from raillake.cli import main

if __name__ == "__main__":
    main()
