"""Entry point for ``python -m lyceum`` and ``spark-submit``."""

from lyceum.cli import main

if __name__ == "__main__":
    main()
