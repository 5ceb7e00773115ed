import sys

from quotelake.cli import main

sys.exit(main())
