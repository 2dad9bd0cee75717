"""DataFrame transformations shared across analyses."""
