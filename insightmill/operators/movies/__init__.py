"""Movie rating prediction from a graph of viewers, movies, people and genres."""
