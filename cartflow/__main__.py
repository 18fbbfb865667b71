"""CLI entry point. Run ``python -m cartflow`` or pass this file to ``spark-submit``."""

import sys

from cartflow.cli import main

sys.exit(main())
