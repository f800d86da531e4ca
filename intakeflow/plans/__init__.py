"""Ready-made jobs over an intake table folder, each taking (spark, folder)."""
