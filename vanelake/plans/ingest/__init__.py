"""Plans that ingest messages from the topic into tables."""
