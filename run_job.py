"""Launcher for ``spark-submit``: ``run_job.py <job> <input> <output>``."""

from tabstats.jobs import main

if __name__ == "__main__":
    main()
