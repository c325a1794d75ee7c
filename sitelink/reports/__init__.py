"""Reports on the site master, match results and data marts."""
