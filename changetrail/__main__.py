"""Entry point for `python -m changetrail` and spark-submit."""

from changetrail.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
