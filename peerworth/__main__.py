"""Run a job with ``python -m peerworth``, or by passing this file to ``spark-submit``."""

from peerworth.cli import main

if __name__ == "__main__":
    main()
