"""Reports on traffic, delays, fleets, networks and data quality, as DataFrame functions."""
