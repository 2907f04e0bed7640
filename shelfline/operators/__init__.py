"""DataFrame -> DataFrame transforms of the warehouse."""
