"""DataFrame transformations that make up the attribution pipeline."""
