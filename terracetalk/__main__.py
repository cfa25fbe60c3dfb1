"""Entry point for ``python -m terracetalk`` and ``spark-submit``."""

from terracetalk.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
