import sys

from orderstar.cli import main

sys.exit(main())
