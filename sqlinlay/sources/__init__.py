"""I/O for input tables, directory trees, versioned outputs and scratch space."""
