"""Raw table ingestion and crawl progress tracking."""
