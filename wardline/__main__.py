"""Entry point for ``python -m wardline`` and ``spark-submit``."""

from wardline.cli import main

raise SystemExit(main())
