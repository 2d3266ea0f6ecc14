import sys

from closeout.cli import main

sys.exit(main())
