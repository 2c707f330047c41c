SELECT * FROM risk_windows
