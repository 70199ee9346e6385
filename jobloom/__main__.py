"""CLI entry point for ``python -m jobloom`` and ``spark-submit jobloom/__main__.py``."""

from jobloom.cli import main

if __name__ == "__main__":
    main()
