"""DataFrame-to-DataFrame operators. None collects rows to the driver."""
