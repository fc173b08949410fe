import sys

from layerload.cli import main

sys.exit(main())
