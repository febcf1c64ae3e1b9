"""End-to-end jobs. Each publishes its output as a new version, so it is safe to stop and rerun."""
