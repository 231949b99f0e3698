"""Entry point for ``python -m tendertill`` and ``spark-submit``."""

import sys

from tendertill.cli import main

sys.exit(main())
