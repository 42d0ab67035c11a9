"""CLI entry point for `python -m eventfold` and `spark-submit`."""

from eventfold.cli import main

if __name__ == "__main__":
    main()
