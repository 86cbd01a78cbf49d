"""DataFrame -> DataFrame operators of the fleet jobs."""
