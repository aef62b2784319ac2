"""Entry point for ``python -m botsift`` and for ``spark-submit``."""

from botsift.cli import main

if __name__ == "__main__":
    main()
