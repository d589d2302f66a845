"""Entry point for ``python -m shiftloom`` and for ``spark-submit``."""

from shiftloom.cli import main

if __name__ == "__main__":
    main()
