"""Entry point for `python -m eventfeat` and for `spark-submit`."""

from eventfeat.cli import main

if __name__ == "__main__":
    main()
