"""Column expressions shared by all jobs. All are independent of the session time zone."""
