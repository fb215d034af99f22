"""CLI entry point for `python -m wardstar` and `spark-submit wardstar/__main__.py`."""

from wardstar.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
