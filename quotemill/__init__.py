"""Clean, store, rank and analyse periodic market snapshots on Apache Spark."""
