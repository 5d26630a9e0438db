"""Entry point for `python -m feedgauge` and `spark-submit`."""

from feedgauge.cli import main

main()
