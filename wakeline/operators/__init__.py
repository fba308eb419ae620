"""DataFrame-to-DataFrame transformations. These only write to scratch tables."""
