"""Plans over the raw tables: staging, marts, metrics, reports, monitoring, sketches, models, maintenance and the daily pipeline."""
