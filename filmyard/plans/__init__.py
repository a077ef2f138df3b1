"""Business logic for the film data, as DataFrame transformations shared across jobs."""
