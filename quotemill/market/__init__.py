"""Market-wide analytics: data coverage, market structure and relationships between assets."""
