"""Entry point for ``python -m starmill`` and for ``spark-submit``."""

from starmill.cli import main

raise SystemExit(main())
