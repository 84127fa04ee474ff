"""Read warehouse tables from files, a catalog or a SQL database."""
