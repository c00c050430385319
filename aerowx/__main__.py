"""``python -m aerowx``: see ``aerowx.cli``."""

import sys

from aerowx.cli import main

sys.exit(main())
