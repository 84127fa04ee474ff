"""Monthly reports and the jobs that publish them."""
