"""Reports and models for crawl health, data quality and the housing market."""
