"""Feature rows, the hold-out split and the weather-delay forest."""
