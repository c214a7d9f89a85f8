"""Plans that inspect the topic's payloads."""
