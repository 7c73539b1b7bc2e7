import sys

from venuemill.cli import main

sys.exit(main())
