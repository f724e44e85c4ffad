"""CLI entry point: ``python -m lensgraft --help``."""

from lensgraft.cli import main

if __name__ == "__main__":
    main()
