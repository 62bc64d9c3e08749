"""Plans: the four table cleaners, reports, dashboard feeds and whole jobs."""
