"""CLI entry point for `python -m rentalmart` and `spark-submit`."""

from rentalmart.cli import main

raise SystemExit(main())
