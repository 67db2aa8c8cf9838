import sys

from rehouse.cli import main

sys.exit(main())
