"""Entry point for `python -m tillhouse` and for `spark-submit`."""

from tillhouse.cli import main

main()
