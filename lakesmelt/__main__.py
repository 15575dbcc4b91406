"""Entry point for ``python -m lakesmelt``."""

from lakesmelt.cli import main

main()
