"""CLI entry point for `python -m txnrisk` and spark-submit."""

from txnrisk.cli import main

main()
