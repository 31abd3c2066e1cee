"""Entry point for `python -m hirefunnel` and for spark-submit."""

from hirefunnel.cli import main

if __name__ == "__main__":
    main()
