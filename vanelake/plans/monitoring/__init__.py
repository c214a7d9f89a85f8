"""Plans that monitor the collectors, the topic and its consumers."""
