"""Publish API responses to the topic and ingest its messages into the lake and the catalog."""
