"""Jobs for table ingestion, maintenance and analytics."""
