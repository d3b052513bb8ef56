"""Standard reports and the SQL views that expose them to dashboards."""
