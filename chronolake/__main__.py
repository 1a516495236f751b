"""CLI entry point: ``python -m chronolake --help``."""

import sys

from chronolake.cli import main

sys.exit(main())
