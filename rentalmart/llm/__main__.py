"""CLI entry point for `python -m rentalmart.llm JOB ...`."""

from rentalmart.cli import main

raise SystemExit(main(subjects=["llm"]))
