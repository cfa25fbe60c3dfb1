"""Rankings, breakdowns and time series that go beyond the daily reports."""
