SELECT * FROM timeseries
