"""DataFrame -> DataFrame transforms; none of them collects data to the driver."""
