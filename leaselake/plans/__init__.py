"""Layer transforms (bronze, silver, star schema), reports and layer jobs."""
