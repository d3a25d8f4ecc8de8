"""CLI entry point for `python -m playtally` and `spark-submit`."""

import sys

from playtally.cli import main

sys.exit(main())
