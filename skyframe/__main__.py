"""``python -m skyframe``: see ``skyframe.cli``."""

import sys

from .cli import main

sys.exit(main())
