"""End-to-end jobs: engagement tables, the daily KPI series and the hourly
refresh requests."""
