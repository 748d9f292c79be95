"""Entry point for ``python -m perpupil`` and ``spark-submit``."""

from perpupil.cli import main

main()
