"""``python -m rnaspark JOB DATA_DIR OUTPUT``: see ``rnaspark.cli``."""

from rnaspark.cli import main

main()
