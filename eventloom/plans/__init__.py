"""Event extraction plans: the compiled mapping and the SQL expressions generated from it."""
