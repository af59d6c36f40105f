"""CLI entry point. Run `python -m tritally` or pass this file to `spark-submit`."""

from tritally.cli import main

if __name__ == "__main__":
    main()
