"""Entry point for ``python -m wordwake`` and ``spark-submit``."""

from wordwake.cli import main

if __name__ == "__main__":
    main()
