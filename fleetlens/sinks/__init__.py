"""Writers for job outputs and incrementally updated tables."""
