"""Route punctuality analysis by location and time."""
