"""Entry point for `python -m lendmill` and `spark-submit`."""

import sys

from lendmill.cli import main

sys.exit(main())
