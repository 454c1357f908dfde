"""Entry point for ``python -m quoteloom`` and ``spark-submit``."""

import sys

from quoteloom.cli import main

sys.exit(main())
