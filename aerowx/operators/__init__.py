"""DataFrame operators: nearest-station matching, enrichment joins and cleaning, unions."""
