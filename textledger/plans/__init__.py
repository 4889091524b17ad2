"""Report plans: each function builds one lazy DataFrame from input tables."""
