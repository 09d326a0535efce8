"""Column expressions shared by the reports: channels, periods, time bounds, safe ratios."""
