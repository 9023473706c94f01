import sys

from lakepipe.cli import main

sys.exit(main())
