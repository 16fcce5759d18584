"""Column expressions. Nothing here runs a job or depends on the session time zone."""
