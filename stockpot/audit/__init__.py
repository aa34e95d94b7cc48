"""Health reports on the recipe source, the topic and the catalog."""
