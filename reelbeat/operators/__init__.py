"""DataFrame operators over the film, rating, tag and track tables."""
