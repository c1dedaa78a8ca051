"""CLI entry point for `python -m tidewater` and spark-submit."""

from tidewater.cli import main

if __name__ == "__main__":
    main()
