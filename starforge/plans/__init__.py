"""The film-diary warehouse: staging, cleaned dimensions, fact, snapshot, reports, loads."""
