"""``python -m reviewscope <job> ...`` runs the command-line jobs of :mod:`reviewscope.plans.cli`."""

import sys

from reviewscope.plans.cli import main

sys.exit(main())
