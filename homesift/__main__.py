"""Entry point for ``python -m homesift`` and ``spark-submit``."""

from homesift.cli import main

if __name__ == "__main__":
    main()
