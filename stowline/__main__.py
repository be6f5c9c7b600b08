"""Entry point for `python -m stowline` and for spark-submit."""

from stowline.cli import main

if __name__ == "__main__":
    main()
