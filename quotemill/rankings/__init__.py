"""Asset rankings for the latest date, over the full history, and by weighted composite score."""
