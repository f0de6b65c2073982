"""Entry point for `python -m celltrail` and for `spark-submit`."""

from celltrail.cli import main

if __name__ == "__main__":
    main()
