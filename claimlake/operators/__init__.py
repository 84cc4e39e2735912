"""DataFrame-to-DataFrame operators of the claim pipeline."""
