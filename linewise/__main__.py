"""Entry point for the command-line interface."""

from linewise.cli import main

if __name__ == "__main__":
    main()
