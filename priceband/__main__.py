import sys

from priceband.cli import main

sys.exit(main())
