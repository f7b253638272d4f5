"""End-to-end jobs: tag models, family runs, merges, reports and the command-line entry."""
