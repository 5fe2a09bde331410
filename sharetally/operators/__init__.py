"""DataFrame-to-DataFrame operators of the engagement pipeline."""
