"""Column expressions: coordinates, exact geometry, circles, rings, grid cells and wall-clock time."""
