"""Entry point for ``python -m citegraph`` and for spark-submit."""

from citegraph.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
