"""Reports over typed transactions, blocks and contracts, grouped by subject."""
