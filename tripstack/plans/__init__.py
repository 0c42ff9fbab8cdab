"""Layer jobs and store maintenance: bronze, silver, gold and their upkeep."""
