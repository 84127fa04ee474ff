"""Statistical models of punctuality."""
