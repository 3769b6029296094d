"""Text writers for word counts, recommendation lists and adjacency lists."""
