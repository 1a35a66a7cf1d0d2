"""Entry point for ``python -m areajoin`` and ``spark-submit``."""

from areajoin.cli import main

if __name__ == "__main__":
    main()
