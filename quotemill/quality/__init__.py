"""Raw record cleaning and data quality reporting for the feed."""
