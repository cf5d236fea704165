"""Customer spend analytics on Spark: from raw invoice lines to scored, segmented customers."""
