"""DataFrame transformations that implement each job's logic."""
