"""Entry point for ``python -m loanloom`` and for ``spark-submit``."""

from loanloom.cli import main

main()
