"""DataFrame -> DataFrame operators for cumulative series reported per location."""
