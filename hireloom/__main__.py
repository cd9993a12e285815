"""CLI entry point for `python -m hireloom` and `spark-submit hireloom/__main__.py`."""

from hireloom.cli import main

if __name__ == "__main__":
    main()
