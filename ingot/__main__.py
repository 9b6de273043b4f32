"""Entry point for ``python -m ingot`` and ``spark-submit``."""

import sys

from ingot.cli import main

sys.exit(main())
