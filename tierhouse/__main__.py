"""CLI entry point. Run ``python -m tierhouse``, or pass this file to ``spark-submit``."""

from tierhouse.cli import main

main()
