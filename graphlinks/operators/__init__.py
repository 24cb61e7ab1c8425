"""DataFrame-to-DataFrame operators of the link-prediction library."""
