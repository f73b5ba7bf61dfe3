"""DataFrame operators: cleaning, data quality, reports, feeds and assessments."""
