"""Match users' groceries to recipes and identify missing ingredients."""
