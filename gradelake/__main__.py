"""Entry point for ``python -m gradelake``."""

import sys

from gradelake.cli import main

sys.exit(main())
