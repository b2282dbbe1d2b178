"""DataFrame-to-DataFrame building blocks. Each takes and returns DataFrames
(writers return nothing) and leaves the physical plan to Catalyst."""
