"""Entry point for ``python -m swimmable`` and ``spark-submit``."""

import sys

from swimmable.cli import main

if __name__ == "__main__":
    sys.exit(main())
