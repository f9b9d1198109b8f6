"""Entry point for `python -m larkwood` and `spark-submit`."""

from larkwood.cli import main

if __name__ == "__main__":
    main()
