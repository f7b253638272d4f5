"""DataFrame-to-DataFrame operators of the tagging engine."""
