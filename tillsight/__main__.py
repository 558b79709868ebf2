"""Entry point for ``python -m tillsight``."""

from tillsight.cli import main

if __name__ == "__main__":
    main()
