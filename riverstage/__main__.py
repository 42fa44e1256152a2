"""Entry point for ``python -m riverstage`` and ``spark-submit``."""

from riverstage.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
