"""End-to-end jobs: each reads its input once and writes or returns its results."""
