"""Storage for jobs: shared scratch space, and folders and tables with atomic commits."""
