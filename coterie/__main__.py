"""Run a job with ``python -m coterie`` or by passing this file to ``spark-submit``."""

from coterie.cli import main

if __name__ == "__main__":
    main()
