"""CLI entry point for ``python -m coldlane`` and ``spark-submit``."""

import sys

from coldlane.cli import main

sys.exit(main())
