"""Entry point for `python -m varve` and for spark-submit."""

import logging
import sys

from varve.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("varve").setLevel(logging.INFO)
    sys.exit(main())
