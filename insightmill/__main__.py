"""Entry point for ``python -m insightmill`` and ``spark-submit insightmill/__main__.py``."""

from insightmill.cli import main

main()
