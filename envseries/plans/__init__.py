"""Multi-step jobs: the full refresh run and incremental maintenance of stored tables."""
