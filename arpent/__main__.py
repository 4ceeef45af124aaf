"""Entry point for ``python -m arpent``."""

import sys

from arpent.cli import main

sys.exit(main())
