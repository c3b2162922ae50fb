"""Company relationship graphs: successions and shared peer lists."""
