"""DataFrame-to-DataFrame transforms. Inputs are DataFrames; nothing is collected."""
