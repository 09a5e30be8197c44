import sys

from termheft.cli import main

sys.exit(main())
