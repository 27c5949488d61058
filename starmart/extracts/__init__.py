"""Individual warehouse load steps, each run on a full source so that its output can be inspected."""
