"""``python -m lakemarts``: see :mod:`lakemarts.cli`."""

import sys

from lakemarts.cli import main

sys.exit(main())
