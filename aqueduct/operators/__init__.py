"""DataFrame-to-DataFrame operators of the water model."""
