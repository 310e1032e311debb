"""``python -m hourglass ...`` runs the command-line entry points in ``hourglass.cli``."""

from hourglass.cli import main

main()
