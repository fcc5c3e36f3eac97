"""End-to-end jobs: history builds, the player summary, page refreshes and the query set."""
