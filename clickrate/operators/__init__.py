"""DataFrame operators of the detector: events, statistics, registry and feedback."""
