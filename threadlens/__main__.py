"""Entry point of ``python -m threadlens``."""

import sys

from threadlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
