"""DataFrame-to-DataFrame transformations, checks and reports."""
