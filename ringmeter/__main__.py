"""Entry point for ``python -m ringmeter`` and ``spark-submit``."""

from ringmeter.cli import main

main()
