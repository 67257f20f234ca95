"""Entry point for `python -m nightledger` and for spark-submit."""

import sys

from nightledger.cli import main

sys.exit(main())
