"""Composed jobs: publishing, the daily refresh, and one function per query."""
