"""Data sources and sinks used by the jobs: input tables, topic, lake and catalog."""
