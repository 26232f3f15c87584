"""Command-line entry point: ``python -m plumbline --help``."""

from plumbline.cli import main

if __name__ == "__main__":
    main()
