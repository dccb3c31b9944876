"""Entry point for ``python -m revmill`` and ``spark-submit``."""

from revmill.cli import main

if __name__ == "__main__":
    main()
