"""Plans: whole jobs and the query entry points, each taking a session and a data folder."""
