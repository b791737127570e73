"""CLI entry point. Run ``python -m tallylog --help`` or pass this file to ``spark-submit``."""

from tallylog.cli import main

if __name__ == "__main__":
    main()
