"""Entry point for ``python -m claimspark`` and ``spark-submit``."""

from claimspark.cli import main

if __name__ == "__main__":
    main()
