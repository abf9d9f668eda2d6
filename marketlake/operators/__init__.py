"""DataFrame-to-DataFrame transformations that are independent of the lake's tables."""
