"""Statistical models fitted on customers and areas."""
