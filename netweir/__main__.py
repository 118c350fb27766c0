"""CLI entry point for `python -m netweir` and `spark-submit`."""

from netweir.cli import main

if __name__ == "__main__":
    main()
