"""CLI entry point for `python -m peerlift` and `spark-submit`."""

from peerlift.cli import main

if __name__ == "__main__":
    main()
