"""Models trained on archived data to validate and extend the manually defined rules."""
