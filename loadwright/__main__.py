"""Run a job with `python -m loadwright` or by passing this file to `spark-submit`."""

from loadwright.cli import main

if __name__ == "__main__":
    main()
