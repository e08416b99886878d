"""Reading source tables, stored warehouse tables, text export and database extracts."""
