"""End-to-end plans over the feeds: the modelling base, queries and jobs."""
